"""Weighted mixing of data sources, where a document may belong to several sources.

Documents are aggregated by *pattern*, the set of sources they belong to. A minimum-cost flow then allocates each
pattern's words to the source quotas. A pattern can supply up to ``max_repeats`` times its size, at a cost per word
that rises every eighth of an epoch, so unseen text is used before repeats and repeats are spread evenly.

For sampling, each pattern's documents are arranged on a *ring* (a circular range of word offsets) in seeded order.
The pattern's flows are assigned consecutive intervals of the ring, called *stretches*, wrapping around as needed. A
document is sampled once for each time a stretch covers its midpoint. Documents are never split, so the sample can
differ from a flow by up to one document. This rounding error is then reduced by adding or removing one copy of the
document whose size is closest to it.
"""

import math
from collections import Counter, deque
from collections.abc import Callable, Mapping
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from rallylab.operators.relational import get_shuffle_partitions
from rallylab.operators.sequences import with_running_aggregates
from rallylab.workspace import materialize

MAX_REPEATS = 3
MAX_PATTERNS = 100_000
COST_STEPS = 8

_ROWS_PER_BUCKET = 1_000_000
_BUCKETS_PER_TASK = 16
_BLOCK_BITS = 6
_DRAW_BITS = 32
_SOURCES_SCHEMA = "source string, source_size bigint, target double, routed bigint"
_ROUTES_SCHEMA = (
    "sources array<string>, pattern int, ring bigint, buckets bigint, "
    "stretches array<struct<source: string, start: bigint, end: bigint>>"
)

Source = str | None
SourceSet = tuple[Source, ...]
Weights = Mapping[Source, float]


class Mixture(NamedTuple):
    """The result of :func:`mix`: sample counts per document and allocations per source.

    ``documents`` has ``doc_id``, ``sources``, ``size``, ``copies``, ``taken`` and ``draws`` (the copies per source).
    ``sources`` has ``source``, ``source_size``, ``target`` and ``routed``. ``routed`` is below the target only when
    overlapping sources together require more than their documents can supply within the repeat limit.
    """

    documents: DataFrame
    sources: DataFrame


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))


def source_order(source: Source) -> tuple:
    """Return a sort key that orders sources by code point, nulls last."""
    return source is None, source or ""


def compute_capped_targets(
    sizes: Mapping[Source, int], weights: Weights, total: int, max_repeats: int
) -> dict[Source, Fraction]:
    """Allocate ``total`` by weight, capping each source at ``max_repeats`` times its size and redistributing excess."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("Weights must not be negative.")
    positive_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_total = Fraction(total)
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        targets[source] = min(
            remaining_total * positive_weights[source] / remaining_weight,
            Fraction(max_repeats * sizes[source]),
        )
        remaining_total -= targets[source]
        remaining_weight -= positive_weights[source]
    return targets


class _ResidualNetwork:
    """The residual flow network between patterns and source ``quotas``."""

    def __init__(self, quotas: Mapping[Source, int]):
        self.inflows: dict[Source, Counter] = {source: Counter() for source in quotas}
        self._quotas, self._unmet = quotas, dict(quotas)
        self._exhausted: set[Source] = set()

    def supply(self, pattern: SourceSet, num_words: int) -> None:
        """Push up to ``num_words`` of flow from ``pattern``, rerouting other patterns where that frees capacity."""
        while num_words and (path := self._augmenting_path(pattern)):
            *reroutes, (_, entry_source, _) = path
            end_source = path[0][1]
            bottleneck = min(
                num_words,
                self._unmet[end_source],
                *(
                    self.inflows[from_source][rerouted]
                    for rerouted, _, from_source in reroutes
                ),
            )
            self.inflows[entry_source][pattern] += bottleneck
            for rerouted, to_source, from_source in reroutes:
                self.inflows[to_source][rerouted] += bottleneck
                self.inflows[from_source][rerouted] -= bottleneck
            self._unmet[end_source] -= bottleneck
            num_words -= bottleneck

    def _augmenting_path(self, pattern: SourceSet) -> list[tuple]:
        """Find an augmenting path as (pattern, to_source, from_source) steps, listed backwards from an unmet quota."""
        candidate_sources = [
            source for source in pattern if source not in self._exhausted
        ]
        queue = deque(
            sorted(
                candidate_sources,
                key=lambda source: -self._unmet[source] / max(self._quotas[source], 1),
            )
        )
        paths = {source: [(pattern, source, None)] for source in queue}
        while queue:
            source = queue.popleft()
            if self._unmet[source]:
                return paths[source]
            for other_pattern in +self.inflows[source]:
                for neighbor in other_pattern:
                    if neighbor not in paths and neighbor not in self._exhausted:
                        paths[neighbor] = [
                            (other_pattern, neighbor, source),
                            *paths[source],
                        ]
                        queue.append(neighbor)
        self._exhausted.update(paths)
        return []


def solve_min_cost_flow(
    sizes: Mapping[SourceSet, int], quotas: Mapping[Source, int], max_repeats: int
) -> dict[Source, Counter]:
    """Solve the minimum-cost maximum flow and return the number of words each source receives from each pattern.

    Only the arcs into patterns have a cost, so each successive shortest path uses the cheapest such arc with
    remaining capacity. The arcs are therefore filled in cost order, which works for any increasing cost curve.
    """
    network = _ResidualNetwork(quotas)
    for step in range(max_repeats * COST_STEPS):
        for pattern, size in sizes.items():
            network.supply(
                pattern, size * (step + 1) // COST_STEPS - size * step // COST_STEPS
            )
    return network.inflows


def _create_dataframe(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def _assign_ring_positions(rows: DataFrame, seed: int) -> DataFrame:
    """Add ``middle``, the offset of each document's midpoint on its pattern's ring.

    Documents are ordered by a seeded hash and bucketed by hash range, so the running sum of a large pattern is
    distributed across many tasks. The number of buckets does not affect the result.
    """
    seeded_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "size"), 64 - _DRAW_BITS
    )
    bucket = F.shiftright(F.col("draw") * F.col("buckets"), _DRAW_BITS)
    bucketed_df = rows.withColumn("draw", seeded_hash).select(
        "doc_id", "size", "pattern", "draw", bucket.alias("bucket")
    )

    totals_df = bucketed_df.groupBy("pattern", "bucket").agg(
        F.sum("size").alias("total")
    )
    block = F.shiftright("bucket", _BLOCK_BITS)
    bucket_ends_df = materialize(
        with_running_aggregates(
            totals_df, ["pattern"], "bucket", sums={"end": F.col("total")}, block=block
        )
    )
    bucket_window = Window.partitionBy("pattern", "bucket").orderBy(
        "draw", "doc_id", "size"
    )
    running_size = F.sum("size").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    midpoint = (
        F.col("end")
        - F.col("total")
        + running_size
        - F.col("size")
        + F.shiftright("size", 1)
    )
    return bucketed_df.join(bucket_ends_df, ["pattern", "bucket"]).select(
        "doc_id", "size", "pattern", "draw", midpoint.alias("middle")
    )


def _coverage_count(stretch: Column) -> Column:
    def count_hits_before(offset: Column) -> Column:
        return F.call_function(
            "div", offset - 1 - F.col("middle") + F.col("ring"), F.col("ring")
        )

    return (
        F.when(
            F.col("size") > 0,
            count_hits_before(stretch["end"]) - count_hits_before(stretch["start"]),
        )
        .otherwise(0)
        .cast("int")
    )


def _array_sum(array_col: str) -> Column:
    return F.aggregate(array_col, F.lit(0), lambda total, count: total + count)


def _compute_rounding_corrections(coverage_df: DataFrame) -> DataFrame:
    """For each pattern and stretch, pick the document copy to add or remove that best reduces the rounding error.

    Each document is a candidate for only one stretch, and never gets more copies than its pattern has epochs.
    """
    stretch = F.col("stretches")[F.col("stretch")]
    size = F.col("size")
    gap = F.col("gap")
    candidates_df = coverage_df.select(
        "*", F.posexplode("counts").alias("stretch", "count")
    )
    rounding_error = F.max(stretch["end"] - stretch["start"]) - F.sum(
        size * F.col("count")
    )
    gaps_df = candidates_df.groupBy("pattern", "stretch").agg(
        rounding_error.alias("gap")
    )

    can_add_copy = _array_sum("counts") * F.col("ring") < F.array_max("stretches.end")
    reduces_gap = size.between(1, 2 * F.abs(gap) - 1) & F.when(
        gap > 0, can_add_copy
    ).otherwise(F.col("count") > 0)
    best_correction = F.min(
        F.struct(
            F.abs(size - F.abs(gap)),
            "middle",
            F.signum(gap).cast("int").alias("change"),
        )
    )
    return (
        candidates_df.where(F.col("draw") % F.size("stretches") == F.col("stretch"))
        .join(F.broadcast(gaps_df), ["pattern", "stretch"])
        .where(reduces_gap)
        .groupBy("pattern", "stretch")
        .agg(best_correction.alias("best"))
        .groupBy("pattern")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("stretch", "best"))).alias(
                "corrections"
            )
        )
    )


def _sample_documents(rows: DataFrame, routes_df: DataFrame, seed: int) -> DataFrame:
    """Compute the copies of each document. Broadcasts hold one entry per pattern and source, whatever the row count."""

    def build_draw(stretch: Column, index: Column) -> Column:
        correction = F.try_element_at("corrections", index)
        delta = F.when(
            (correction["middle"] == F.col("middle")) & (F.col("size") > 0),
            correction["change"],
        )
        copies = F.col("counts")[index] + F.coalesce(delta, F.lit(0))
        return F.struct(stretch["source"].alias("source"), copies.alias("copies"))

    positions_df = materialize(
        _assign_ring_positions(rows.join(F.broadcast(routes_df), "sources"), seed)
    )
    coverage_df = positions_df.join(F.broadcast(routes_df), "pattern").withColumn(
        "counts", F.transform("stretches", _coverage_count)
    )
    return (
        coverage_df.join(
            F.broadcast(_compute_rounding_corrections(coverage_df)), "pattern", "left"
        )
        .withColumn(
            "draws",
            F.filter(
                F.transform("stretches", build_draw), lambda draw: draw["copies"] > 0
            ),
        )
        .withColumn("copies", _array_sum("draws.copies"))
        .select(
            "doc_id",
            "sources",
            "size",
            "copies",
            (F.col("size") * F.col("copies")).alias("taken"),
            "draws",
        )
    )


def mix(
    docs: DataFrame,
    weights: Weights | Callable[[list[Source]], Weights],
    total: int | None = None,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    size: Column | None = None,
) -> Mixture:
    """Compute how often to sample each document so that ``total`` words are split across sources by ``weights``.

    ``source_col`` holds a source name or an array of names. ``weights`` maps names to weights, or is a function that
    builds this mapping from the names sorted by :func:`source_order`; sources without a weight are not sampled.
    ``size`` defaults to the word count of ``text``, with no length limit, and ``total`` to the combined size of all
    documents. The result is deterministic for a given ``seed``.

    Each input row produces one output row. Rows without a source belong to the null source, and rows with a null or
    zero size are not sampled. Duplicate rows and rows with null ids are treated like any other, and ties between
    documents are broken by their seeded order. Other columns are ignored, and empty input gives empty output.
    The flow is solved on the driver, so more than ``MAX_PATTERNS`` distinct patterns raise ``ValueError``.
    """
    spark = docs.sparkSession
    source_names = F.col(source_col)
    if not isinstance(docs.select(source_names).schema[0].dataType, ArrayType):
        source_names = F.array(source_names)
    source_names = F.when(
        F.size(source_names) > 0, source_names.cast("array<string>")
    ).otherwise(F.array(F.lit(None)))
    size = F.greatest(
        (word_count("text") if size is None else size).cast("long"), F.lit(0)
    )
    patterns = F.array_sort(F.array_distinct(source_names))
    doc_sizes_df = materialize(
        docs.select(id_col, patterns, size).toDF("doc_id", "sources", "size")
    )

    pattern_stats = (
        doc_sizes_df.groupBy("sources")
        .agg(F.sum("size"), F.count("*"))
        .orderBy("sources")
        .take(MAX_PATTERNS + 1)
    )
    if len(pattern_stats) > MAX_PATTERNS:
        raise ValueError(
            f"The documents fall into more than {MAX_PATTERNS} patterns of sources; merge small sources."
        )
    pattern_sizes = {
        tuple(pattern): num_words for pattern, num_words, _ in pattern_stats
    }
    source_sizes = Counter()
    for pattern, num_words in pattern_sizes.items():
        source_sizes.update(dict.fromkeys(pattern, num_words))

    weights = (
        weights(sorted(source_sizes, key=source_order))
        if callable(weights)
        else weights
    )
    total = sum(pattern_sizes.values()) if total is None else total
    targets = compute_capped_targets(source_sizes, weights, total, max_repeats)
    flow = solve_min_cost_flow(
        pattern_sizes,
        {source: round(target) for source, target in targets.items()},
        max_repeats,
    )

    rows_per_bucket = min(
        sum(num_docs for *_, num_docs in pattern_stats)
        / (_BUCKETS_PER_TASK * get_shuffle_partitions(docs)),
        _ROWS_PER_BUCKET,
    )
    routes = []
    for pattern_id, (pattern, num_words, num_docs) in enumerate(pattern_stats):
        offsets = list(
            accumulate((flow[source][tuple(pattern)] for source in pattern), initial=0)
        )
        routes.append(
            (
                pattern,
                pattern_id,
                num_words,
                math.ceil(num_docs / rows_per_bucket),
                list(zip(pattern, offsets, offsets[1:])),
            )
        )
    source_stats = [
        (name, num_words, float(targets[name]), flow[name].total())
        for name, num_words in source_sizes.items()
    ]
    return Mixture(
        _sample_documents(
            doc_sizes_df, _create_dataframe(spark, routes, _ROUTES_SCHEMA), seed
        ),
        _create_dataframe(spark, source_stats, _SOURCES_SCHEMA),
    )
