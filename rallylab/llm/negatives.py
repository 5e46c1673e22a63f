"""Hard negative mining for contrastive training, using a secondary sort.

Anchors are scored against all candidates block by block. Each relevant pair is encoded as a composite key of anchor,
descending score and id, and ``repartitionAndSortWithinPartitions`` sorts the keys. An iterator then scans each
anchor's scores in descending order: a positive opens a score window, and subsequent negatives are emitted until the
window is full or the scores drop below its lower bound.

Each block keeps only its local top-k for each window. These include the global top-k, so the result is exact while
the shuffle carries only a few keys per anchor and block instead of every pair.
"""

import math
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from rallylab.llm.shards import MIN_SHARDS, VALUES_PER_SHARD
from rallylab.operators.relational import get_shuffle_partitions
from rallylab.workspace import materialize

TRIPLET_SCHEMA = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"

_PAIR_SCHEMA = pa.schema(dict.fromkeys(("anchor", "id", "score"), pa.int64()))
_SCORES_PER_BATCH = 1 << 20
_KEYS_PER_TASK = 1 << 21
_MAX_EXACT_DOUBLE_INT = 1 << 53
_INT64_MAX = (1 << 63) - 1

# Key layout: anchor, descending score, flag (0 = positive, 1 = negative), id. Encoded so that keys sort bytewise.
_KEY_FORMAT = ">QQBQ"
_ANCHOR_BYTES = 8
_SIGN_BIT = 1 << 63


@dataclass(frozen=True)
class MiningWindows:
    """Pair each of an anchor's top ``positives`` with the top ``negatives`` scoring ``percent`` to 100% of it."""

    positives: int = 5
    negatives: int = 5
    percent: int = 80

    def __post_init__(self):
        if min(self.positives, self.negatives) < 1 or not 0 <= self.percent <= 100:
            raise ValueError(
                "positives and negatives must be at least 1, and percent from 0 to 100."
            )

    def floor(self, score):
        """Return the window's lower bound for a positive's score, or an array of scores, without overflowing."""
        return score // 100 * self.percent - (-(score % 100) * self.percent // 100)


def _prepare_labelled_vectors(
    df: DataFrame, id_col: str, vector_col: str, label_col: str
) -> DataFrame:
    if not isinstance(
        df.select(vector_col).schema[0].dataType.elementType, IntegralType
    ):
        raise TypeError(
            f"{vector_col} must hold integers; convert it with fixed_point."
        )
    columns = (
        F.col(id_col).cast("long"),
        F.col(label_col),
        F.col(vector_col).cast("array<bigint>"),
    )
    non_null_df = (
        df.select(*columns)
        .toDF("id", "label", "vector")
        .dropna()
        .where(F.forall("vector", F.isnotnull))
    )
    deduplicated_df = non_null_df.groupBy("id").agg(
        F.min(F.struct("label", "vector")).alias("row")
    )
    return materialize(deduplicated_df.select("id", "row.*"))


def _to_matrix(table: pa.Table) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(table), len(vectors[0]))


def _top_k_in_ranges(
    scores: np.ndarray,
    eligible: np.ndarray,
    lows: np.ndarray,
    highs: np.ndarray,
    k: int,
) -> tuple:
    """Return (anchor, column) indices of the top ``k`` eligible scores per anchor and range; lower columns win ties."""
    anchor_idx, col_idx = np.nonzero(
        eligible & (scores >= lows.min(1)[:, None]) & (scores <= highs.max(1)[:, None])
    )
    order = np.lexsort((-scores[anchor_idx, col_idx], anchor_idx))
    anchor_idx = anchor_idx[order]
    col_idx = col_idx[order]
    score = scores[anchor_idx, col_idx][:, None]
    in_range = (lows[anchor_idx] <= score) & (score <= highs[anchor_idx])
    prefix_counts = in_range.cumsum(axis=0) - in_range
    is_top_k = (
        in_range
        & (prefix_counts - prefix_counts[np.searchsorted(anchor_idx, anchor_idx)] < k)
    ).any(axis=1)
    return anchor_idx[is_top_k], col_idx[is_top_k]


def _score_block_pairs(
    anchors: DataFrame,
    candidates: DataFrame,
    grid: tuple[int, int],
    select_pairs: Callable,
) -> DataFrame:
    """Score every anchor block against every candidate block and keep the pairs chosen by ``select_pairs``.

    ``select_pairs`` receives a batch of anchors, their scores, and masks of the candidates with the same label and
    with a different label. Both masks exclude the anchor itself.
    """

    def score_cell(anchor_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        if not (len(anchor_block) and len(candidate_block)):
            return _PAIR_SCHEMA.empty_table()
        candidate_block = candidate_block.sort_by("id")
        ids = candidate_block["id"].to_numpy()
        queries = _to_matrix(anchor_block)
        vectors = _to_matrix(candidate_block)
        score_bound = (
            np.abs(queries.astype(float)) @ np.abs(vectors.astype(float)).max(axis=0)
        ).max()
        if score_bound >= _INT64_MAX:
            raise OverflowError(
                "Inner products may not fit in 64 bits; scale the vectors down."
            )
        if score_bound < _MAX_EXACT_DOUBLE_INT:
            queries = queries.astype(float)
            vectors = vectors.astype(float)
        labels = (
            pa.chunked_array(
                anchor_block["label"].chunks + candidate_block["label"].chunks
            )
            .combine_chunks()
            .dictionary_encode()
        )
        anchor_labels, labels = np.split(labels.indices.to_numpy(), [len(anchor_block)])

        results = []
        batch_size = max(_SCORES_PER_BATCH // len(candidate_block), 1)
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(anchor_block), batch_size)
        ):
            anchor_ids = anchor_block["id"][batch].to_numpy()
            scores = (queries[batch] @ vectors.T).astype(np.int64)
            same_label = anchor_labels[batch, None] == labels
            not_self = anchor_ids[:, None] != ids
            anchor_idx, col_idx = select_pairs(
                anchor_block[batch],
                scores,
                not_self & same_label,
                not_self & ~same_label,
            )
            results.append(
                pa.table(
                    [anchor_ids[anchor_idx], ids[col_idx], scores[anchor_idx, col_idx]],
                    _PAIR_SCHEMA,
                )
            )
        return pa.concat_tables(results)

    def group_by_cell(vectors_df: DataFrame, axis: int):
        """Hash-partition the vectors along ``axis`` of the grid and replicate them along the other axis."""
        cell = [
            F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
            for num_blocks in grid
        ]
        cell[axis] = F.pmod(F.xxhash64("id"), F.lit(grid[axis])).cast("int")
        replicated_df = vectors_df.select(
            "*",
            cell[0].alias("across"),
            cell[1].alias("down"),
            F.size("vector").alias("length"),
        )
        return replicated_df.repartition(max(grid), "across", "down", "length").groupBy(
            "across", "down", "length"
        )

    return (
        group_by_cell(anchors, 0)
        .cogroup(group_by_cell(candidates, 1))
        .applyInArrow(score_cell, "anchor bigint, id bigint, score bigint")
    )


def _encode_sort_keys(pairs: DataFrame, is_negative: bool) -> DataFrame:
    def to_sortable_hex(value: Column) -> Column:
        return F.lpad(F.hex(value.bitwiseXOR(-_SIGN_BIT)), 16, "0")

    fields = (
        to_sortable_hex(F.col("anchor")),
        to_sortable_hex(F.bitwise_not("score")),
        F.lit(f"0{is_negative:d}"),
    )
    return pairs.select(F.unhex(F.concat(*fields, to_sortable_hex(F.col("id")))))


def sweep(keys: Iterable[bytes], windows: MiningWindows) -> Iterator[tuple]:
    """Yield ``TRIPLET_SCHEMA`` rows from sorted keys, holding only the open windows in memory, not an anchor's rows."""
    current_anchor, negative_counts = None, {}
    for key in keys:
        anchor, encoded_score, is_negative, candidate_id = struct.unpack(
            _KEY_FORMAT, key
        )
        anchor, score, candidate_id = (
            anchor - _SIGN_BIT,
            ~(encoded_score - _SIGN_BIT),
            candidate_id - _SIGN_BIT,
        )
        if anchor != current_anchor:
            current_anchor, negative_counts = anchor, {}
        if not is_negative:
            negative_counts[candidate_id, score] = 0
            continue
        negative_counts = {
            positive: count + 1
            for positive, count in negative_counts.items()
            if count < windows.negatives and score >= windows.floor(positive[1])
        }
        for (positive, positive_score), rank in negative_counts.items():
            yield anchor, positive, rank, candidate_id, positive_score, score


def mine(
    candidates: DataFrame,
    anchors: DataFrame,
    windows: MiningWindows = MiningWindows(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    block_values: int = VALUES_PER_SHARD,
) -> DataFrame:
    """Mine (anchor, positive, hard negative) triplets, scored by the inner product of integer vectors.

    The result follows ``TRIPLET_SCHEMA``. An anchor's positives are the top-scoring candidates with the same label,
    excluding itself; negatives have a different label. Higher scores rank first and ties go to the smaller id. If
    fewer candidates qualify than ``windows`` requests, all of them are used.

    Candidates and anchors with a null id, label, vector or vector element are dropped. Both are deduplicated by id,
    keeping the lowest label and vector. Vectors are compared only with vectors of the same length, which may be zero
    or very large. Inner products that could overflow 64 bits raise an error rather than produce a wrong score. Other
    columns are ignored, and empty input gives empty output.
    """
    spark = candidates.sparkSession
    anchors, candidates = (
        _prepare_labelled_vectors(df, id_col, vector_col, label_col)
        for df in (anchors, candidates)
    )
    input_stats = [
        df.agg(F.count("*"), F.sum(F.size("vector") + 1)).first()
        for df in (anchors, candidates)
    ]
    num_anchor_blocks, num_candidate_blocks = (
        math.ceil((num_values or 1) / block_values) for _, num_values in input_stats
    )
    grid = num_anchor_blocks, max(num_candidate_blocks, MIN_SHARDS)

    def select_positives(
        _: pa.Table, scores: np.ndarray, same_label: np.ndarray, __: np.ndarray
    ) -> tuple:
        kth_index = max(scores.shape[1] - windows.positives, 0)
        kth_score = np.partition(np.where(same_label, scores, -_INT64_MAX), kth_index)[
            :, kth_index, None
        ]
        return _top_k_in_ranges(
            scores,
            same_label,
            kth_score,
            np.full_like(kth_score, _INT64_MAX),
            windows.positives,
        )

    def select_hard_negatives(
        anchor_batch: pa.Table,
        scores: np.ndarray,
        _: np.ndarray,
        different_label: np.ndarray,
    ) -> tuple:
        highs = np.array(
            [
                np.resize(positive_scores, windows.positives)
                for positive_scores in anchor_batch["highs"].to_pylist()
            ]
        )
        return _top_k_in_ranges(
            scores, different_label, windows.floor(highs), highs, windows.negatives
        )

    rank_window = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    ranked_df = _score_block_pairs(
        anchors, candidates, grid, select_positives
    ).withColumn("rank", F.row_number().over(rank_window))
    positives_df = materialize(ranked_df.where(F.col("rank") <= windows.positives))
    upper_bounds_df = positives_df.groupBy(F.col("anchor").alias("id")).agg(
        F.collect_list("score").alias("highs")
    )
    negatives_df = _score_block_pairs(
        anchors.join(upper_bounds_df, "id"), candidates, grid, select_hard_negatives
    )

    max_keys = input_stats[0][0] * windows.positives * (1 + windows.negatives * grid[1])
    num_partitions = max(
        math.ceil(max_keys / _KEYS_PER_TASK), get_shuffle_partitions(candidates)
    )
    keys_df = _encode_sort_keys(positives_df, is_negative=False).union(
        _encode_sort_keys(negatives_df, is_negative=True)
    )
    triplets_rdd = (
        keys_df.rdd.map(lambda row: (bytes(row[0]), None))
        .repartitionAndSortWithinPartitions(
            num_partitions, lambda key: zlib.crc32(key[:_ANCHOR_BYTES])
        )
        .keys()
        .mapPartitions(lambda sorted_keys: sweep(sorted_keys, windows))
    )
    return spark.createDataFrame(triplets_rdd, TRIPLET_SCHEMA, verifySchema=False)
