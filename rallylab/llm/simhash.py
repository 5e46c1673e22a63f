"""Near-duplicate detection with SimHash fingerprints and deletion-variant signatures.

Fingerprints are split into ``d // 2 + 1`` segments, so any two within Hamming distance ``d`` differ by at most one
bit in some segment (Zhang et al., SSDBM 2013). Distinct fingerprints with the same value in a segment form a
*bucket*. Each bucket is indexed under every variant of its segment with one wildcard bit. An equi-join on the
variants finds neighbouring buckets, whose members are then verified by full Hamming distance.

Fingerprints are deduplicated first. A variant belongs to at most two buckets, so the join has no hot key.
Small buckets carry their members through the join and are verified in the JVM. A larger bucket is sent to NumPy
once, with its neighbours. An oversized bucket is split into blocks across many tasks, each of which emits a spanning
forest of its edges. Buckets grow with the corpus, so two large blocks are first joined on subsets of their remaining
bits.
"""

from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallylab.llm.components import (
    EDGE_SCHEMA,
    contract_edges,
    find_connected_components,
)
from rallylab.llm.texts import (
    WHITESPACE,
    build_byte_table,
    map_texts,
    lengths_to_offsets,
    iter_bounded_slices,
    concat_ranges,
    split_words,
    sanitize_text,
)
from rallylab.operators.relational import join_lookup, repartition_if_small
from rallylab.workspace import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BLOCK_SIZE = 8192

_BUCKET_KEY = ["segment", "value"]
_BLOCK_KEY = [*_BUCKET_KEY, "block"]
_VARIANT_KEY = ["wildcard", "variant"]
# Bucket columns carried through the join: size, minimum fingerprint and, for small buckets, all members.
_BUCKET_COLUMNS = ["size", "member", "few"]
_MAX_SMALL_BUCKET_SIZE = 16
_MAX_MEDIUM_BLOCK_SIZE = 256
_PAIRS_PER_BATCH = 1 << 17
# Looking up one candidate costs about as much as comparing this many contiguous fingerprints.
_LOOKUP_COST = 8
_WORD_BYTE_TABLE = build_byte_table(WHITESPACE, lower_case=True)
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def _simhash(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = split_words(texts, _WORD_BYTE_TABLE)
    word_counts = np.diff(words.first)
    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    first_words = concat_ranges(words.first[:-1], shingle_counts)
    spans = map(
        slice,
        words.starts[first_words].data,
        (words.starts[first_words + np.repeat(widths, shingle_counts)] - 1).data,
    )
    hashes = map(
        xxhash.xxh64_intdigest,
        map(words.data.tobytes().__getitem__, spans),
        repeat(HASH_SEED),
    )
    hash_bytes = (
        np.fromiter(hashes, "<u8", len(first_words)).view(np.uint8).reshape(-1, 8)
    )

    # Build one histogram per text and hash byte to count eight bits at once.
    histogram_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    bit_counts = [
        np.bincount(histogram_offsets + byte, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte in hash_bytes.T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > shingle_counts[:, None],
            axis=1,
            bitorder="little",
        )
        .view("<i8")
        .ravel()
    )


def compute_fingerprints(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and a 64-bit ``fingerprint`` (a signed long) for every row.

    Text is split on ASCII whitespace and A-Z is lowercased. A bit is set if it is set in the XXH64 hash of more than
    half of the word shingles, counting duplicates. A text with fewer than ``shingle_words`` words forms a single
    shingle, and a text with no words has fingerprint 0.
    """
    text_df = repartition_if_small(
        docs.select(F.col(id_col).alias("doc_id"), sanitize_text(text_col))
    )
    return map_texts(
        text_df, lambda texts: [_simhash(texts, shingle_words)], "fingerprint bigint"
    )


def _segment_masks(max_distance: int) -> Column:
    num_segments = max_distance // 2 + 1
    bounds = [
        FINGERPRINT_BITS * index // num_segments for index in range(num_segments + 1)
    ]
    masks = np.array(
        [(1 << end) - (1 << start) for start, end in zip(bounds, bounds[1:])], np.uint64
    )
    return F.array(
        *[F.lit(mask).cast("long") for mask in masks.view(np.int64).tolist()]
    )


def _is_within_distance(left_col: str, right_col: str, max_distance: int) -> Column:
    return F.bit_count(F.col(left_col).bitwiseXOR(F.col(right_col))) <= max_distance


def _candidate_bucket_pairs(buckets: DataFrame, max_distance: int) -> DataFrame:
    """Return bucket pairs that may contain an edge: self-pairs, and buckets whose segment values differ by one bit.

    In each pair, the ``host`` bucket is at least as large as the ``guest`` bucket.
    """
    wildcard_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.col("wildcard")
    )
    variants = (
        buckets.withColumn(
            "wildcard", F.explode(F.sequence(F.lit(0), F.lit(FINGERPRINT_BITS - 1)))
        )
        .where(F.getbit("segment", "wildcard") == 1)
        .select(
            "wildcard",
            F.col("value").bitwiseAND(F.bitwise_not(wildcard_bit)).alias("variant"),
            *_BUCKET_COLUMNS,
        )
    )
    is_set = F.getbit("member", "wildcard") == 1
    joined = (
        variants.where(~is_set)
        .alias("clear")
        .join(variants.where(is_set).hint("merge").alias("set"), _VARIANT_KEY)
    )
    clear_bucket, set_bucket = (
        F.struct(*[f"{side}.{name}" for name in _BUCKET_COLUMNS])
        for side in ("clear", "set")
    )

    # Most buckets hold a single fingerprint. Pairs of such buckets are verified in the join itself.
    is_match = _is_within_distance("clear.member", "set.member", max_distance)
    segment = F.filter(
        _segment_masks(max_distance), lambda mask: mask.bitwiseAND(wildcard_bit) != 0
    )[0]
    neighbour_pairs = joined.where(
        is_match | (F.col("clear.size") > 1) | (F.col("set.size") > 1)
    ).select(
        segment, F.greatest(clear_bucket, set_bucket), F.least(clear_bucket, set_bucket)
    )
    self_pairs = buckets.where(F.col("size") > 1).select(
        "segment", F.struct(*_BUCKET_COLUMNS), F.struct(*_BUCKET_COLUMNS)
    )
    return neighbour_pairs.union(self_pairs).toDF("segment", "host", "guest")


def _verify_small_buckets(bucket_pairs: DataFrame, max_distance: int) -> DataFrame:
    """Compare the members of small bucket pairs and return matches as edges in ``node`` and ``parent``.

    Pairs whose ``host`` bucket is too large to carry its members pass through with nulls in these columns.
    """
    is_small = (F.col("host.size") == 1) | F.isnotnull("host.few")

    def explode_members(bucket_col: str) -> Column:
        return F.explode_outer(
            F.when(
                is_small,
                F.coalesce(f"{bucket_col}.few", F.array(f"{bucket_col}.member")),
            )
        )

    is_edge = _is_within_distance("node", "parent", max_distance) & (
        F.col("node") != F.col("parent")
    )
    member_pairs = bucket_pairs.withColumn("node", explode_members("host")).withColumn(
        "parent", explode_members("guest")
    )
    return member_pairs.where(F.isnull("node") | is_edge)


def _build_tiles(
    bucket_pairs: DataFrame, blocks: DataFrame, block_size: int
) -> DataFrame:
    """Pair each ``host`` block with the ``guest`` fingerprints to compare it against, in the ``others`` column.

    Small and medium guest blocks are combined into one tile; each larger block gets its own.
    """

    def segment_value(bucket_col: str) -> Column:
        return F.col(f"{bucket_col}.member").bitwiseAND(F.col("segment"))

    def explode_block_ids(size_col: str, first_block: Column) -> Column:
        return F.explode(
            F.sequence(
                first_block.cast("long"), F.ceil(F.col(size_col) / block_size) - 1
            )
        ).alias("block")

    guest_blocks = bucket_pairs.select(
        "segment",
        segment_value("guest").alias("value"),
        explode_block_ids("guest.size", F.lit(0)),
        segment_value("host").alias("host_value"),
        F.col("host.size").alias("host_size"),
    )
    is_self_pair = F.col("value") == F.col("host_value")
    large_block_key = F.when(
        F.size("members") > _MAX_MEDIUM_BLOCK_SIZE, F.struct("value", "block")
    ).alias("alone")
    host_block = explode_block_ids(
        "host_size", F.when(is_self_pair, F.col("block")).otherwise(0)
    )
    return (
        guest_blocks.join(blocks, _BLOCK_KEY)
        .select(
            "segment",
            F.col("host_value").alias("value"),
            host_block,
            large_block_key,
            "members",
        )
        .repartition(*_BLOCK_KEY)
        .groupBy(*_BLOCK_KEY, "alone")
        .agg(F.flatten(F.collect_list("members")).alias("others"))
        .join(blocks, _BLOCK_KEY)
        .select("members", "others")
    )


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


def _split_bit_masks(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> list[np.int64]:
    """Split the bits that vary within either block into enough masks that every matching pair is equal under one."""
    varying_bits = np.bitwise_or.reduce(left ^ left[0]) | np.bitwise_or.reduce(
        right ^ right[0]
    )
    remaining_distance = max(
        max_distance
        - int(_hamming_distance(left[0] & ~varying_bits, right[0] & ~varying_bits)),
        0,
    )
    bits = 1 << np.arange(FINGERPRINT_BITS, dtype=np.int64)
    return [
        np.bitwise_or.reduce(part)
        for part in np.array_split(
            bits[bits & varying_bits != 0], remaining_distance + 1
        )
    ]


class _MaskedJoin:
    """Lazy equi-join of two blocks on the bits in ``mask``. ``size`` gives the pair count without generating pairs."""

    def __init__(self, left: np.ndarray, right: np.ndarray, mask: np.int64):
        self._left, self._right = (
            side[np.argsort(side & mask)] for side in (left, right)
        )
        left_keys = self._left & mask
        right_keys = self._right & mask
        self._starts = np.searchsorted(right_keys, left_keys)
        self._counts = np.searchsorted(right_keys, left_keys, "right") - self._starts
        self.size = int(self._counts.sum())

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for row_slice in iter_bounded_slices(
            lengths_to_offsets(self._counts), _PAIRS_PER_BATCH
        ):
            counts = self._counts[row_slice]
            yield np.repeat(self._left[row_slice], counts), self._right[
                concat_ranges(self._starts[row_slice], counts)
            ]


def iter_candidate_pairs(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of candidate pairs, as broadcastable arrays, covering every match between two blocks.

    Falls back to all-pairs comparison when the blocks are small, or so similar that a join would prune few pairs.
    """
    num_pairs = len(left) * len(right)
    if num_pairs > _PAIRS_PER_BATCH:
        joins = [
            _MaskedJoin(left, right, mask)
            for mask in _split_bit_masks(left, right, max_distance)
        ]
        if _LOOKUP_COST * sum(join.size for join in joins) < num_pairs:
            return chain.from_iterable(joins)
    step = max(_PAIRS_PER_BATCH // len(right), 1)
    return (
        (left[start : start + step, None], right) for start in range(0, len(left), step)
    )


def _verify_tiles(
    tiles: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[np.ndarray]:
    for batch in tiles:
        sides = [
            np.split(side.flatten().to_numpy(), np.cumsum(side.value_lengths())[:-1])
            for side in batch.columns
        ]
        for left, right in zip(*sides):
            for candidates in iter_candidate_pairs(left, right, max_distance):
                if (is_match := _hamming_distance(*candidates) <= max_distance).any():
                    yield np.stack(
                        [
                            endpoints[is_match]
                            for endpoints in np.broadcast_arrays(*candidates)
                        ]
                    )


def build_edges_and_tiles(
    distinct_fingerprints: DataFrame, max_distance: int, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the edges between small buckets, found in the JVM, and the tiles to search in Python for the rest."""
    members = distinct_fingerprints.select(
        "fingerprint", F.explode(_segment_masks(max_distance)).alias("segment")
    )
    members = members.withColumn(
        "value", F.col("fingerprint").bitwiseAND(F.col("segment"))
    )
    bucket_sizes = members.groupBy(*_BUCKET_KEY).agg(
        F.count("*").alias("size"), F.min("fingerprint").alias("member")
    )
    oversized_buckets = materialize(bucket_sizes.where(F.col("size") > block_size))
    block_id = F.coalesce(
        F.pmod(F.xxhash64("fingerprint"), F.ceil(F.col("size") / block_size)), F.lit(0)
    )
    blocks = materialize(
        join_lookup(
            members,
            oversized_buckets.drop("member"),
            _BUCKET_KEY,
            spread_by="fingerprint",
        )
        .groupBy(
            *_BUCKET_KEY, block_id.alias("block"), F.isnull("size").alias("is_whole")
        )
        .agg(F.collect_list("fingerprint").alias("members"))
    )

    inline_members = F.when(
        F.size("members").between(2, _MAX_SMALL_BUCKET_SIZE), F.col("members")
    )
    unsplit_buckets = blocks.where("is_whole").select(
        *_BUCKET_KEY,
        F.size("members").cast("long"),
        F.array_min("members"),
        inline_members,
    )
    buckets = unsplit_buckets.union(
        oversized_buckets.withColumn("few", F.lit(None))
    ).toDF(*_BUCKET_KEY, *_BUCKET_COLUMNS)
    filtered_pairs = materialize(
        _verify_small_buckets(
            _candidate_bucket_pairs(buckets, max_distance), max_distance
        )
    )
    tiles = _build_tiles(
        filtered_pairs.where(F.isnull("node")),
        blocks.drop("is_whole").hint("merge"),
        block_size,
    )
    return filtered_pairs.select("node", "parent").dropna(), tiles


def find_spanning_edges(
    distinct_fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return edges that give the same connected components as all fingerprint pairs within ``max_distance`` bits."""
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}.")
    small_bucket_edges, tiles = build_edges_and_tiles(
        distinct_fingerprints, max_distance, block_size
    )
    tile_edges = tiles.mapInArrow(
        lambda batches: contract_edges(_verify_tiles(batches, max_distance)),
        EDGE_SCHEMA,
    )
    return tile_edges.union(
        small_bucket_edges.select(
            F.greatest("node", "parent"), F.least("node", "parent")
        )
    )


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add ``component_id`` to materialized rows of ``doc_id`` and ``fingerprint``; see :func:`near_duplicates`."""
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots = find_connected_components(
        find_spanning_edges(distinct_fingerprints, max_distance, block_size)
    )
    with_roots = distinct_fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_roots = materialize(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    assignments = join_lookup(
        with_roots, component_ids, ["root"], spread_by="fingerprint"
    ).select("fingerprint", "component_id")
    return join_lookup(
        fingerprints, assignments, ["fingerprint"], spread_by="doc_id"
    ).select(*fingerprints.columns, "component_id")


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints match if they differ in at most ``max_distance`` bits; no match is missed. Texts are never
    truncated. Null and empty texts have fingerprint 0 and are matched like any other. Duplicate rows are preserved.
    Rows with a null id are matched too, but do not contribute to ``component_id``. Other columns are ignored, and
    empty input produces empty output.
    """
    return cluster_fingerprints(
        materialize(compute_fingerprints(docs, shingle_words, id_col, text_col)),
        max_distance,
    )
