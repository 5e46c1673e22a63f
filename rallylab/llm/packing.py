"""Packing documents into training sequences of bounded length, using hierarchical best-fit bin packing.

Pieces are hash-partitioned into groups of bounded size, and each group is packed with best-fit decreasing. Nearly
full bins become sequences immediately. Underfull bins become the items of the next round, which merges several
groups into one, until a single group remains. The rounds operate only on lengths; token ids are joined to the
resulting placements afterwards.
"""

import bisect
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylab.llm.pieces import TOKEN_ID_DTYPE, packed_ids, read_tokenizer_definition
from rallylab.llm.texts import (
    lengths_to_offsets,
    broadcast_with_worker_cache,
    concat_ranges,
    split_batches_by_bytes,
    sanitize_text,
    to_bytes,
)
from rallylab.llm.token_files import TokenizerEncoder
from rallylab.operators.relational import repartition_if_small
from rallylab.workspace import materialize

SEQUENCE_CAPACITY = 1024

_PLACEMENT_SCHEMA = (
    "group bigint, item bigint, bin bigint, offset bigint, open_fill bigint"
)


@dataclass(frozen=True)
class PackingHierarchy:
    """Settings for the packing rounds: groups hold about ``group_size`` items and are merged ``fan_in`` at a time.

    A bin counts as nearly full if its unused fraction is at most ``slack``.
    """

    group_size: int = 1 << 16
    fan_in: int = 16
    slack: float = 0.002

    def __post_init__(self):
        if not (2 <= self.fan_in <= self.group_size and 0 <= self.slack < 1):
            raise ValueError(
                "fan_in must be from 2 to group_size, and slack from 0 to below 1."
            )


def split_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = SEQUENCE_CAPACITY,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize and split documents into rows of ``doc_id``, ``piece``, ``start``, ``length`` and packed ``token_ids``.

    Each document is encoded as its token ids followed by ``end_id``, with no length limit. It is split only if it
    exceeds ``capacity``, in which case the first piece holds the remainder and all others are full. Null and empty
    texts produce only ``end_id``. Rows with null or duplicate ids are treated like any other. Other columns are
    ignored, and empty input gives empty output.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1.")
    get_encoder = broadcast_with_worker_cache(
        docs.sparkSession, read_tokenizer_definition(tokenizer_file), TokenizerEncoder
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            data, offsets = to_bytes(get_encoder().encode(batch["text"]))
            offsets = offsets // TOKEN_ID_DTYPE.itemsize
            ids = np.insert(data.view(TOKEN_ID_DTYPE), offsets[1:], end_id)
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // capacity)
            doc_idx = np.repeat(np.arange(len(batch)), piece_counts)
            piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            ends = (
                doc_lengths[doc_idx]
                - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
            )
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "token_ids": packed_ids(ids, lengths_to_offsets(lengths)),
                }
            )

    texts_df = repartition_if_small(
        docs.select(F.col(id_col).alias("doc_id"), sanitize_text(text_col))
    )
    schema = f"{texts_df.select('doc_id').schema.toDDL()}, piece int, start bigint, length bigint, token_ids binary"
    return texts_df.mapInArrow(tokenize_and_split, schema)


def best_fit(sizes: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin it fits in. Return bin ids (first item's index) and offsets."""
    free_spaces = []
    bins_by_free_space = defaultdict(list)
    bins, offsets = [], []
    for item, size in enumerate(sizes):
        bin_id, free_space = item, capacity
        if (best_idx := bisect.bisect_left(free_spaces, size)) < len(free_spaces):
            free_space = free_spaces[best_idx]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_idx]
        if not bins_by_free_space[free_space - size]:
            bisect.insort(free_spaces, free_space - size)
        bins_by_free_space[free_space - size].append(bin_id)
        bins.append(bin_id)
        offsets.append(capacity - free_space)
    return bins, offsets


def _pack_groups(
    items: DataFrame, groups: int, capacity: int, hierarchy: PackingHierarchy
) -> DataFrame:
    """Run one packing round, assigning each item a ``bin`` and an ``offset``.

    ``open_fill`` is set on the first item of each bin carried over to the next round. A group carries over its
    emptiest bins, up to the number that keeps the next group within its size limit; the rest become sequences as is.
    This limit misses no merges as long as a group carries over more than ``fan_in`` bins per round: if two bins fit
    together, one is at most half full; best fit leaves at most one such bin per group; and every carried-over bin
    has at least as much free space for it as the bins that were closed.
    """

    def pack_group(table: pa.Table) -> pa.Table:
        table = table.sort_by([("size", "descending"), ("item", "ascending")])
        sizes = table["size"].to_numpy()
        bins, offsets = best_fit(sizes.tolist(), capacity)
        bin_loads = np.bincount(bins, sizes, len(table)).astype(np.int64)
        underfull_bins = np.flatnonzero(
            (bin_loads > 0) & (capacity - bin_loads > capacity * hierarchy.slack)
        )
        open_bins = underfull_bins[
            np.argsort(bin_loads[underfull_bins], kind="stable")
        ][: hierarchy.group_size // hierarchy.fan_in]
        is_closed = np.isin(np.arange(len(table)), open_bins, invert=True)
        placements = {
            "bin": table["item"].take(bins),
            "offset": offsets,
            "open_fill": pa.array(bin_loads, mask=is_closed),
        }
        return pa.table({"group": table["group"], "item": table["item"], **placements})

    return materialize(
        items.repartition(groups, "group")
        .groupBy("group")
        .applyInArrow(pack_group, _PLACEMENT_SCHEMA)
    )


def _places(
    items: DataFrame, groups: int, capacity: int, hierarchy: PackingHierarchy
) -> DataFrame:
    """Run the remaining rounds recursively and return the final ``sequence_id`` and ``offset`` of each ``item``."""
    placements_df = _pack_groups(items, groups, capacity, hierarchy)
    if groups == 1:
        return placements_df.select("item", F.col("bin").alias("sequence_id"), "offset")
    num_parent_groups = math.ceil(groups / hierarchy.fan_in)
    open_bins_df = placements_df.dropna().select(
        "item",
        F.col("open_fill").alias("size"),
        (placements_df.group % num_parent_groups).alias("group"),
    )
    merged_bins_df = _places(open_bins_df, num_parent_groups, capacity, hierarchy).toDF(
        "bin", "sequence_id", "base"
    )
    return placements_df.join(merged_bins_df, "bin", "left").select(
        "item",
        F.coalesce("sequence_id", "bin").alias("sequence_id"),
        (F.col("offset") + F.coalesce("base", F.lit(0))).alias("offset"),
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    hierarchy: PackingHierarchy = PackingHierarchy(),
) -> DataFrame:
    """Pack rows contiguously into sequences by ``length``, adding ``sequence_id`` and ``offset`` columns.

    Rows are hash-partitioned, so packing efficiency does not depend on the input order. Rows of equal length are
    placed in input order, and duplicate rows are placed separately. Rows whose length is null, below 1 or above
    ``capacity`` are kept with a null placement. Existing ``sequence_id`` and ``offset`` columns are replaced, and
    all others pass through. Empty input gives empty output.
    """
    columns = (
        F.struct("*"),
        F.monotonically_increasing_id(),
        F.col("length").cast("long"),
    )
    indexed_df = materialize(
        pieces.drop("sequence_id", "offset")
        .select(*columns)
        .toDF("row", "item", "size")
    )
    is_partial = F.col("size").between(1, capacity - 1).eqNullSafe(True)

    partial_df = indexed_df.where(is_partial)
    num_groups = max(math.ceil(partial_df.count() / hierarchy.group_size), 1)
    items_df = partial_df.select(
        "item", "size", F.pmod(F.xxhash64("item"), F.lit(num_groups)).alias("group")
    )
    packed_df = partial_df.join(
        _places(items_df, num_groups, capacity, hierarchy), "item"
    ).select("row", "sequence_id", "offset")

    is_full = F.col("size") == capacity
    full_or_invalid_df = indexed_df.where(~is_partial).select(
        "row", F.when(is_full, F.col("item")), F.when(is_full, 0)
    )
    return packed_df.union(full_or_invalid_df).select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with its ``length``, packed ``token_ids`` and ``pieces``.

    The piece offsets mark where a trainer resets attention and positions. Rows that :func:`pack_pieces` left
    without a placement are dropped.
    """
    piece_metadata = F.struct("offset", "length", "doc_id", "piece").alias("about")
    sequences_df = (
        packed.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(
            F.sum("length").alias("length"),
            F.sort_array(F.collect_list(F.struct(piece_metadata, "token_ids"))).alias(
                "parts"
            ),
        )
    )
    concatenated_ids = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return sequences_df.select(
        "sequence_id",
        "length",
        concatenated_ids.alias("token_ids"),
        F.col("parts.about").alias("pieces"),
    )
