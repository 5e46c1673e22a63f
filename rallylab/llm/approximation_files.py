"""Exact top-k integer inner product search with one vector-approximation file per shard (Weber et al., VLDB 1998).

The distance of a vector is its negated inner product with the query. Each dimension is quantized into cells, and a
vector is approximated by its cell indices, a few bits each. Scanning the approximations gives a lower and an upper
bound for every distance. Exact vectors are then read in order of lower bound, until the next candidate cannot
displace the k-th result.

Only the approximations are sent to the search tasks. Exact vectors are stored in separate files in the shared
folder, and a task reads only the pages that contain a candidate. It prunes each shard against its results so far.
An index with more tasks than the cluster can run concurrently is searched in waves of increasing size. Each wave uses
the k-th score from all earlier waves as its threshold, so later tasks read and return very little data.
"""

import math
import shutil
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from rallylab.llm import bitpack, shards
from rallylab.llm.saved import Arrays, pack_arrays, unpack_arrays
from rallylab.llm.shards import (
    VALUES_PER_BLOCK,
    VALUES_PER_SHARD,
    SHARDS_PER_TASK,
    Best,
    ShardedIndex,
)
from rallylab.llm.task_files import create_file, open_file
from rallylab.llm.texts import concat_ranges
from rallylab.sources import files
from rallylab.sources.tables import VersionedFolder
from rallylab.workspace import materialize, scratch_folder

CELL_BITS = 5

_MAX_SCORE = np.iinfo(np.int64).max
_BOUNDS_PER_BATCH = 1 << 21
_EXACT_DTYPE = np.dtype("<i8")
_PAGE_BYTES = 4096
_BATCH_GROWTH_FACTOR = 8


def fixed_point(vector: Column | str, scale: int) -> Column:
    """Compute ``floor(scale * x)`` for every component, in double precision. Non-finite values become null."""
    return F.transform(
        vector,
        lambda x: F.when(
            F.abs(x.cast("double")) < math.inf, F.floor(x.cast("double") * scale)
        ),
    )


def quantize_vectors(
    ids: np.ndarray, vectors: np.ndarray, cell_bits: int = CELL_BITS
) -> Arrays:
    """Quantize each dimension into equal-width cells, and tighten each cell's bounds to its min and max values."""
    values = vectors.astype(float)
    normalized = (values - values.min(axis=0)) / (np.ptp(values, axis=0) + 1)
    cells = np.minimum(normalized * (1 << cell_bits), (1 << cell_bits) - 1).astype(
        np.uint8
    )
    low, high = (
        np.full((1 << cell_bits, vectors.shape[1]), fill_value)
        for fill_value in (np.inf, -np.inf)
    )
    np.minimum.at(low, (cells, np.arange(vectors.shape[1])), values)
    np.maximum.at(high, (cells, np.arange(vectors.shape[1])), values)
    return {
        "ids": ids,
        "cells": bitpack.pack(cells, cell_bits),
        "low": low,
        "high": high,
        "vectors": vectors,
    }


class PagedVectors:
    """A file-backed matrix that reads each page lazily on first access. ``loaded`` flags the pages already read."""

    def __init__(self, uri: str, size: int, length: int):
        self._file = open_file(uri)
        self._rows = np.empty((size, length), _EXACT_DTYPE)
        self._per_page = max(_PAGE_BYTES // self._rows[0].nbytes, 1)
        self.loaded = np.zeros(math.ceil(size / self._per_page), bool)

    def __getitem__(self, row_indices: np.ndarray) -> np.ndarray:
        pages = np.unique(row_indices // self._per_page)
        pages = pages[~self.loaded[pages]]
        for contiguous_pages in filter(
            len, np.split(pages, np.flatnonzero(np.diff(pages) > 1) + 1)
        ):
            first_row = int(contiguous_pages[0]) * self._per_page
            buffer = self._rows[
                first_row : first_row + len(contiguous_pages) * self._per_page
            ]
            buffer.flat = np.frombuffer(
                self._file.read_at(buffer.nbytes, first_row * buffer[0].nbytes),
                _EXACT_DTYPE,
            )
        self.loaded[pages] = True
        return self._rows[row_indices]


class LoadedShard:
    """A shard with each vector's cell decoded to a centre and radius. Exact vectors are read from ``folder``."""

    def __init__(self, arrays: Arrays, folder: str | None = None):
        self.ids, (cell_count, num_dims) = arrays["ids"], arrays["low"].shape
        cells = bitpack.unpack(
            arrays["cells"], cell_count.bit_length() - 1, len(self.ids) * num_dims
        )
        low, high = (
            arrays[bound][cells.reshape(-1, num_dims), np.arange(num_dims)]
            for bound in ("low", "high")
        )
        self.centres = (high + low) / 2
        self.radii = (high - low) / 2
        self.extents = np.maximum(-low, high).max(axis=0)
        self.vectors = (
            PagedVectors(f"{folder}/{arrays['file_name']}", *low.shape)
            if folder
            else arrays["vectors"]
        )


class ShardSearch(Best):
    """Top-k results for a block of queries in one shard, merged with the earlier results in ``found``.

    ``vectors_read`` counts the exact vectors that the search read.
    """

    def __init__(
        self,
        shard: LoadedShard,
        ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        found: Best | None = None,
    ):
        super().__init__(len(ids), k, -_MAX_SCORE)
        if found:
            self.ids = found.ids
            self.scores = found.scores
            self.lowest = found.lowest
        self.vectors_read = 0
        self._shard = shard
        self._query_ids = ids
        self._queries = queries
        batch_size = max(_BOUNDS_PER_BATCH // len(shard.ids), 1)
        for start in range(0, len(ids), batch_size):
            self._refine(
                *self._filter(np.arange(start, min(start + batch_size, len(ids))))
            )

    def _filter(self, asking: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, row index and lower bound of each top-k candidate, sorted by query and bound."""
        queries = self._queries[asking].astype(float)
        max_abs_score = np.abs(queries) @ self._shard.extents
        if max_abs_score.max() >= _MAX_SCORE:
            raise OverflowError(
                "Inner products may not fit in 64 bits; scale the vectors down."
            )
        rounding_error = max_abs_score * (queries.shape[1] + 4) * np.finfo(float).eps
        estimates = -queries @ self._shard.centres.T
        max_error = np.abs(queries) @ self._shard.radii.T + rounding_error[:, None]
        is_self_match = self._query_ids[asking, None] == self._shard.ids
        estimates[is_self_match] = np.inf
        lower = np.ceil(estimates - max_error)
        upper = estimates + max_error
        kth_index = min(self.k, upper.shape[1]) - 1
        upper.partition(kth_index, axis=1)
        query_indices, row_indices = np.nonzero(
            (
                lower
                <= np.minimum(upper[:, kth_index], -self.scores[asking, -1])[:, None]
            )
            & ~is_self_match
        )
        lower_bounds = lower[query_indices, row_indices]
        order = np.lexsort((lower_bounds, query_indices))
        return asking[query_indices[order]], row_indices[order], lower_bounds[order]

    def _refine(
        self,
        query_indices: np.ndarray,
        row_indices: np.ndarray,
        lower_bounds: np.ndarray,
    ) -> None:
        """Score ``k`` candidates per query at a time. Equal bounds are sorted by id, so ties can also stop early."""
        ids = self._shard.ids[row_indices]
        _, cursors, counts = np.unique(
            query_indices, return_index=True, return_counts=True
        )
        ends = cursors + counts
        while len(cursors):
            batch = concat_ranges(cursors, np.minimum(ends - cursors, self.k))
            self.vectors_read += len(batch)
            scores = np.einsum(
                "ij,ij->i",
                self._queries[query_indices[batch]],
                self._shard.vectors[row_indices[batch]],
            )
            self.offer(query_indices[batch], ids[batch], scores)

            has_more = cursors + self.k < ends
            cursors = cursors[has_more] + self.k
            ends = ends[has_more]
            bound = lower_bounds[cursors]
            kth_distance = -self.scores[query_indices[cursors], -1]
            can_improve = (bound < kth_distance) | (
                (bound == kth_distance)
                & (ids[cursors] < self.ids[query_indices[cursors], -1])
            )
            cursors = cursors[can_improve]
            ends = ends[can_improve]


def _prepare_integer_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    if not isinstance(
        df.select(vector_col).schema[0].dataType.elementType, IntegralType
    ):
        raise TypeError(
            f"{vector_col} must hold integers; convert it with fixed_point."
        )
    return shards.deduplicate_by_id(
        shards.select_valid_vectors(df, id_col, vector_col, "bigint")
    )


@dataclass(frozen=True)
class FileIndex(ShardedIndex):
    """A sharded index of approximations. Each shard references its file of exact vectors in ``folder``."""

    folder: str

    def save(self, path: str) -> None:
        """Save the index to ``path``, replacing any existing one, so later runs can search it without a rebuild."""
        spark = self.shards.sparkSession
        source_folder = self.folder

        def copy_files(
            target_folder: str, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            for row in (
                batch[i : i + 1] for batch in batches for i in range(len(batch))
            ):
                arrays = unpack_arrays(row["arrays"][0].as_py())
                file_name, target_file = create_file(target_folder, 0, ".vectors")
                with target_file, open_file(
                    f"{source_folder}/{arrays['file_name']}"
                ) as source_file:
                    shutil.copyfileobj(source_file, target_file)
                yield row.drop_columns("arrays").append_column(
                    "arrays", [pack_arrays(arrays | {"file_name": file_name})]
                )

        def write_version(version_path: str) -> None:
            copy_partition = partial(
                copy_files, files.qualified_uri(spark, f"{version_path}/vectors")
            )
            self.shards.mapInArrow(copy_partition, self.shards.schema).write.parquet(
                f"{version_path}/shards"
            )

        VersionedFolder(spark, path).commit(write_version)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FileIndex":
        version_path = VersionedFolder(spark, path).latest_path()
        shards_df = spark.read.parquet(f"{version_path}/shards")
        num_shards = (shards_df.agg(F.max("shard")).first()[0] or 0) + 1
        return cls(
            shards_df, num_shards, files.qualified_uri(spark, f"{version_path}/vectors")
        )


def build_index(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    cell_bits: int = CELL_BITS,
    shard_values: int = VALUES_PER_SHARD,
) -> FileIndex:
    """Index integer vectors, quantized to ``cell_bits`` per dimension, in shards of about ``shard_values`` values.

    Rows with a null id, and vectors that are null, empty or contain a null, are dropped; zero vectors are kept. Rows
    are deduplicated by id, keeping the smallest vector. Other columns are ignored.
    """
    if not 1 <= cell_bits <= 8:
        raise ValueError("cell_bits must be from 1 to 8.")
    folder = files.qualified_uri(
        vectors.sparkSession, scratch_folder(vectors.sparkSession)
    )

    def build_shard(ids: np.ndarray, matrix: np.ndarray) -> Arrays:
        arrays, (file_name, file) = quantize_vectors(
            ids, matrix, cell_bits
        ), create_file(folder, 0, ".vectors")
        with file:
            file.write(arrays.pop("vectors").astype(_EXACT_DTYPE).tobytes())
        return arrays | {"file_name": file_name}

    # Hash-partition by id so that duplicate vectors do not skew the shards.
    deduplicated_df = materialize(_prepare_integer_vectors(vectors, id_col, vector_col))
    num_shards = shards.compute_num_shards(deduplicated_df, shard_values)
    sharded_df = deduplicated_df.withColumn(
        "shard", F.pmod(F.xxhash64("id"), F.lit(num_shards))
    )
    return FileIndex(
        shards.build_shards(sharded_df, num_shards, build_shard), num_shards, folder
    )


def _search_wave(
    index: FileIndex,
    asking: DataFrame,
    wave: range,
    tasks: int,
    k: int,
    block_values: int,
) -> DataFrame:
    """Search one wave (a subrange of the index's ``tasks``) for matches above each query's ``to_beat`` score."""

    def search_shards(
        loaded_shards: list[LoadedShard],
        ids: np.ndarray,
        vectors: np.ndarray,
        to_beat: np.ndarray,
    ) -> Best:
        empty_results = Best(len(ids), k, to_beat[:, None])
        return reduce(
            lambda found, shard: ShardSearch(shard, ids, vectors, k, found),
            loaded_shards,
            empty_results,
        )

    task = F.col("shard") % tasks - wave.start
    wave_index = replace(
        index, shards=index.shards.where(task.between(0, len(wave) - 1))
    )
    replicated_queries_df = asking.withColumn(
        "task", F.explode(F.sequence(F.lit(0), F.lit(len(wave) - 1)))
    )
    open_shard = partial(LoadedShard, folder=index.folder)
    return wave_index.search(
        replicated_queries_df,
        task,
        len(wave),
        open_shard,
        search_shards,
        block_values,
        ["to_beat"],
    )


def top_products(
    index: FileIndex,
    queries: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_values: int = VALUES_PER_BLOCK,
    first_wave: int | None = None,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for the exact top ``k`` inner products of each query.

    Queries are filtered and deduplicated as in :func:`build_index`. Each is compared with the vectors that have the
    same dimension and a different id; if there are fewer than ``k``, all are returned. Ties go to the smaller id. The
    result is empty if the index or the queries are. Products that could overflow 64 bits raise an error rather than
    produce a wrong score.

    ``first_wave`` is the number of tasks that search without a score threshold, by default one per core. It does not
    affect the results.
    """
    first_wave_size = (
        queries.sparkSession.sparkContext.defaultParallelism
        if first_wave is None
        else first_wave
    )
    if min(k, first_wave_size) < 1:
        raise ValueError("k and first_wave must be at least 1.")
    num_tasks = max(
        math.ceil(index.shard_count / SHARDS_PER_TASK),
        min(index.shard_count, first_wave_size),
    )
    queries_df = _prepare_integer_vectors(queries, id_col, vector_col).withColumn(
        "to_beat", F.lit(-_MAX_SCORE)
    )

    wave = range(min(first_wave_size, num_tasks))
    top_k_df = shards.top_k_per_query(
        _search_wave(index, queries_df, wave, num_tasks, k, block_values), k
    )
    while wave := range(wave.stop, min(wave.stop * _BATCH_GROWTH_FACTOR, num_tasks)):
        top_k_df = materialize(top_k_df)
        kth_scores_df = top_k_df.where(F.col("rank") == k).select(
            F.col("query_id").alias("id"), "score"
        )
        # Subtract 1 because a candidate tied with the k-th score can still win the tie-break on id.
        bounded_queries_df = queries_df.join(kth_scores_df, "id", "left").withColumn(
            "to_beat", F.coalesce(F.col("score") - 1, "to_beat")
        )
        matches_df = _search_wave(
            index, bounded_queries_df, wave, num_tasks, k, block_values
        )
        top_k_df = shards.top_k_per_query(
            matches_df.unionByName(top_k_df.drop("rank")), k
        )
    return top_k_df
