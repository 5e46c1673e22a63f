"""Shared utilities for vector search: an index of size-bounded shards that queries are routed to.

Each task loads a few shards and searches them with blocks of queries, so a query is shuffled once, and returns
``k`` results, for each task it is routed to.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rallylab.llm.saved import Arrays, pack_arrays, unpack_arrays
from rallylab.workspace import materialize

VALUES_PER_SHARD = 1 << 21
VALUES_PER_BLOCK = 1 << 18
MIN_SHARDS = 8
SHARDS_PER_TASK = 8
MISSING_ID = np.iinfo(np.int64).max


class Best:
    """Running top-``k`` scores for each query in a batch. Ties are broken by the smaller id.

    Only scores above ``score_threshold`` count as results. It is a scalar, or a column vector with one value per query.
    """

    def __init__(
        self, num_queries: int, k: int, score_threshold: float | int | np.ndarray
    ):
        self.k = k
        self.lowest = score_threshold
        self.scores = np.full((num_queries, k), score_threshold)
        self.ids = np.full((num_queries, k), MISSING_ID)

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Update the top-k with candidates, given as parallel arrays of query index, id and score."""
        updated_queries = np.unique(query_indices)
        query_indices = np.concatenate(
            [np.repeat(updated_queries, self.k), query_indices]
        )
        ids = np.concatenate([self.ids[updated_queries].ravel(), ids])
        scores = np.concatenate([self.scores[updated_queries].ravel(), scores])
        order = np.lexsort((ids, -scores, query_indices))
        top_k = order[
            np.searchsorted(query_indices[order], updated_queries)[:, None]
            + np.arange(self.k)
        ]
        self.ids[updated_queries], self.scores[updated_queries] = (
            ids[top_k],
            scores[top_k],
        )

    def merge(self, other: "Best") -> "Best":
        """Merge in another set of results for the same queries."""
        self.offer(
            np.repeat(np.arange(len(self.ids)), other.k),
            other.ids.ravel(),
            other.scores.ravel(),
        )
        return self


def select_valid_vectors(
    df: DataFrame, id_col: str, vector_col: str, element_type: str
) -> DataFrame:
    """Select ``id`` and ``vector`` from rows with a non-null id and a non-empty vector of finite values."""
    all_finite = F.forall(vector_col, lambda x: F.abs(x.cast("double")) < math.inf)
    valid_df = df.where(
        F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & all_finite
    )
    return valid_df.select(
        F.col(id_col).cast("long"), F.col(vector_col).cast(f"array<{element_type}>")
    ).toDF("id", "vector")


def deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("id").agg(F.min("vector").alias("vector"))


def compute_num_shards(vectors: DataFrame, values_per_shard: int) -> int:
    """Derive the shard count from the data size alone, independent of the cluster."""
    return max(
        math.ceil(
            (vectors.agg(F.sum(F.size("vector"))).first()[0] or 0) / values_per_shard
        ),
        MIN_SHARDS,
    )


def to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def build_shards(
    sharded_df: DataFrame,
    num_shards: int,
    build_fn: Callable[[np.ndarray, np.ndarray], Arrays],
) -> DataFrame:
    """Apply ``build_fn`` to each shard's ids and vectors, and materialize one row per ``shard`` and vector length."""

    def build_shard(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        payload = pack_arrays(
            build_fn(
                table["id"].to_numpy(), to_matrix(table["vector"].combine_chunks())
            )
        )
        return pa.table({"shard": [key[0]], "length": [key[1]], "arrays": [payload]})

    keyed_df = sharded_df.select(
        "id", "vector", F.col("shard").cast("int"), F.size("vector").alias("length")
    )
    groups = keyed_df.repartition(max(num_shards, 1), "shard").groupBy(
        "shard", "length"
    )
    return materialize(
        groups.applyInArrow(build_shard, "shard int, length int, arrays binary")
    )


def top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked_df = candidates.select(
        "query_id", F.row_number().over(window).alias("rank"), "vec_id", "score"
    )
    return ranked_df.where(F.col("rank") <= k)


@dataclass(frozen=True)
class ShardedIndex:
    """A materialized table with one shard's serialized arrays per row, reusable across searches."""

    shards: DataFrame
    shard_count: int

    def search(
        self,
        routed_queries: DataFrame,
        shard_task_id: Column,
        num_tasks: int,
        load_shard: Callable[[Arrays], object],
        search_shards: Callable[..., Best],
        block_values: int,
        extra_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Return ``query_id``, ``vec_id`` and ``score`` for each query's matches in the ``task`` it is routed to.

        ``search_shards`` receives the task's loaded shards, then the ids, vectors and ``extra_cols`` of a query block.
        """

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            shards_by_dim: dict[int, list] = {}
            for batch in batches:
                for dim, payload in zip(
                    *batch.select(["length", "arrays"]).drop_null().columns
                ):
                    shards_by_dim.setdefault(dim.as_py(), []).append(
                        load_shard(unpack_arrays(payload.as_py()))
                    )
                queries = batch.select(
                    ["length", "id", "vector", *extra_cols]
                ).drop_null()
                for dim in shards_by_dim.keys() & set(
                    queries["length"].unique().to_pylist()
                ):
                    dim_queries, step = queries.filter(
                        pc.equal(queries["length"], dim)
                    ), max(block_values // dim, 1)
                    for block in (
                        dim_queries[start : start + step]
                        for start in range(0, len(dim_queries), step)
                    ):
                        ids, *extra_values = (
                            block[name].to_numpy() for name in ("id", *extra_cols)
                        )
                        top_k = search_shards(
                            shards_by_dim[dim],
                            ids,
                            to_matrix(block["vector"]),
                            *extra_values,
                        )
                        is_match = top_k.scores > top_k.lowest
                        columns = (
                            np.repeat(ids, is_match.sum(axis=1)),
                            top_k.ids[is_match],
                            top_k.scores[is_match],
                        )
                        yield pa.record_batch(
                            list(columns), ["query_id", "vec_id", "score"]
                        )

        # Fix the partition count, because searching a shard costs far more than its size in bytes suggests.
        partitioned_df = (
            self.shards.select(
                shard_task_id.cast("int").alias("task"), "length", "arrays"
            )
            .unionByName(
                routed_queries.select(
                    "task",
                    F.size("vector").alias("length"),
                    "id",
                    "vector",
                    *extra_cols,
                ),
                True,
            )
            .repartitionById(num_tasks, "task")
            .sortWithinPartitions(F.isnull("arrays"))
        )
        score_type = routed_queries.schema["vector"].dataType.elementType.simpleString()
        return partitioned_df.mapInArrow(
            search_partition, f"query_id bigint, vec_id bigint, score {score_type}"
        )


def compute_recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ``ground_truth`` neighbours present in ``results``, or 1 if ``ground_truth`` is empty."""
    hits = results.select("query_id", "vec_id", F.lit(1).alias("hit"))
    recall = (
        ground_truth.join(hits, ["query_id", "vec_id"], "left")
        .agg(F.avg(F.coalesce("hit", F.lit(0))))
        .first()[0]
    )
    return 1.0 if recall is None else recall
