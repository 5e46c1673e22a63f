"""Order-dependent operations on logs that avoid sorting a whole match in one task.

``Window.partitionBy("match_id")`` sends an endurance match to a single task. These operators use bounded
partitions instead: *chunks* of 64 frames for adjacent-row lookups, and *blocks* of 65,536 positions for
running aggregates, which are then combined using one summary row per block.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from rallylab.functions.chunks import (
    CHUNK_KEY,
    CHUNK_SIZE,
    get_chunk_column,
    chunk_id,
    chunk_offset,
    chunk_start_seq,
    in_mask,
    seq_mask,
    mask_difference,
)
from rallylab.operators.relational import (
    hint_hash_join_if_small,
    get_shuffle_partitions,
)

BLOCK_BITS_SETTING = "spark.rallylab.blockBits"

# A predicate on two consecutive rows, passed as structs with the earlier row first.
LinkPredicate = Callable[[Column, Column], Column]


def block_index(df: DataFrame, position: Column | str) -> Column:
    """Return the block index of a position. Each block holds ``2 ** spark.rallylab.blockBits`` positions."""
    return F.shiftright(
        position, int(df.sparkSession.conf.get(BLOCK_BITS_SETTING, "16"))
    )


def _pack_chunks(
    log: DataFrame, chunk: Column, columns: Sequence[Column | str]
) -> DataFrame:
    """Collect each chunk's distinct rows into a sorted array. Partial aggregation deduplicates before the shuffle."""
    struct_df = log.select(
        "match_id", chunk.alias("chunk"), F.struct("seq", *columns).alias("row")
    )
    return struct_df.groupBy(*CHUNK_KEY).agg(
        F.sort_array(F.collect_set("row")).alias("rows")
    )


def deduplicate_by_seq(
    log: DataFrame, *columns: Column | str, tasks: int = 0
) -> DataFrame:
    """Return ``match_id``, ``chunk``, ``seq`` and ``columns``, deduplicated to one row per ``seq``.

    The result is partitioned by chunk, so :func:`join_chunks` and :func:`join_spans` do not shuffle it again.
    Packing chunks before the shuffle sorts each task's entire input, which spills for wide rows. If ``tasks`` is
    set, the rows are instead shuffled unpacked into that many partitions, so each task holds only its share.
    """
    if tasks:
        partitioned_df = log.select(
            "match_id", get_chunk_column(log), "seq", *columns
        ).repartition(tasks, *CHUNK_KEY)
        return partitioned_df.distinct()
    return _pack_chunks(log, get_chunk_column(log), columns).select(
        *CHUNK_KEY, F.inline("rows")
    )


def with_previous(
    log: DataFrame,
    *columns: Column | str,
    depth: int = 1,
    link: LinkPredicate | None = None,
) -> DataFrame:
    """Deduplicate like :func:`deduplicate_by_seq` and add each column of the row at ``seq - 1`` as ``prev_<name>``.

    The lag columns are null if that row is missing or ``link`` rejects the pair. With ``depth`` 2, the row at
    ``seq - 2`` is added as ``prev2_<name>``, and so on. The last rows of each chunk are replicated into the next
    chunk, so a single shuffle both deduplicates and co-locates adjacent rows.
    """
    own_chunk = chunk_id()
    target_chunks = F.when(
        chunk_offset() >= CHUNK_SIZE - depth, F.array(own_chunk, own_chunk + 1)
    ).otherwise(F.array(own_chunk))
    aliases = ["row", "prev", *[f"prev{lag}" for lag in range(2, depth + 1)]]
    lagged_arrays = [
        F.concat(F.array_repeat(F.lit(None), lag), "rows").alias(alias)
        for lag, alias in enumerate(aliases)
        if lag
    ]

    is_linked, lag_columns = F.lit(True), []
    for later, earlier in pairwise(aliases):
        is_linked &= F.col(f"{earlier}.seq") + 1 == F.col(f"{later}.seq")
        if link:
            is_linked &= link(F.col(earlier), F.col(later))
        column_names = log.select("seq", *columns).columns
        lag_columns += [
            F.when(is_linked, F.col(f"{earlier}.{name}")).alias(f"{earlier}_{name}")
            for name in column_names
        ]
    return (
        _pack_chunks(log, F.explode(target_chunks), columns)
        .select(
            *CHUNK_KEY,
            F.inline(F.arrays_zip(F.col("rows").alias("row"), *lagged_arrays)),
        )
        .where(chunk_id("row.seq") == F.col("chunk"))
        .select(*CHUNK_KEY, "row.*", *lag_columns)
    )


def run_length_encode(log: DataFrame, *columns: Column | str) -> DataFrame:
    """Run-length encode a log: one row per run of consecutive ``seq`` values with equal ``columns``.

    A run is bounded by ``first_seq`` and ``last_seq`` and never crosses a ``chunk`` boundary. Only one bitmask per
    chunk and value is shuffled, which for slowly changing columns is a small fraction of the log.
    """
    mask = F.col("_mask")
    min_seq = F.col("_low")
    max_seq = F.col("_high")
    is_contiguous = F.bit_count(mask) == max_seq - min_seq + 1
    # A run starts at a set bit preceded by a clear bit. Its length is the number of consecutive set bits from there.
    run_starts = mask_difference(mask, F.shiftleft(mask, 1))
    shifted_mask = F.call_function(
        "shiftrightunsigned", mask, chunk_offset("first_seq")
    )
    last_seq = F.when(is_contiguous, max_seq).otherwise(
        F.col("first_seq")
        + (F.bit_count(mask_difference(shifted_mask, shifted_mask + 1)) - 1)
    )
    return (
        log.groupBy("match_id", chunk_id(), *columns)
        .agg(
            seq_mask().alias("_mask"),
            F.min("seq").alias("_low"),
            F.max("seq").alias("_high"),
        )
        .withColumn(
            "first_seq",
            F.explode(
                F.sequence(min_seq, F.when(is_contiguous, min_seq).otherwise(max_seq))
            ),
        )
        .where(in_mask(run_starts, "first_seq"))
        .withColumn("last_seq", last_seq)
        .drop("_mask", "_low", "_high")
    )


def explode_bitmask(chunks_df: DataFrame, mask_col: str) -> DataFrame:
    """Explode each chunk's row into one row per ``seq`` set in its bitmask."""
    candidate_seqs = F.explode(
        F.sequence(chunk_start_seq(), chunk_start_seq() + (CHUNK_SIZE - 1))
    )
    return (
        chunks_df.where(F.col(mask_col) != 0)
        .withColumn("seq", candidate_seqs)
        .where(in_mask(mask_col))
    )


def run_length() -> Column:
    return F.col("last_seq") - F.col("first_seq") + 1


def _ensure_chunk_column(df: DataFrame) -> DataFrame:
    return df if "chunk" in df.columns else df.select("*", chunk_id())


def join_chunks(df: DataFrame, per_chunk_df: DataFrame) -> DataFrame:
    """Left-join a table keyed by match and chunk, which is expected to be much smaller than ``df``."""
    return _ensure_chunk_column(df).join(
        hint_hash_join_if_small(per_chunk_df), CHUNK_KEY, "left"
    )


def join_spans(df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Range-join each row to the span in its chunk where ``seq`` is between ``first_seq`` and ``last_seq``."""
    return join_chunks(df, spans_df).where(
        F.col("seq").between(F.col("first_seq"), F.col("last_seq"))
    )


def _add(first: Column, second: Column) -> Column:
    return F.coalesce(first, F.lit(0)) + F.coalesce(second, F.lit(0))


def with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    position: Column | str,
    *,
    sums: dict[str, Column] | None = None,
    minima: dict[str, Column] | None = None,
    maxima: dict[str, Column] | None = None,
    inclusive: bool = True,
    block: Column | None = None,
) -> DataFrame:
    """Add running aggregates grouped by ``group_cols`` and ordered by the integer ``position``.

    Each block is aggregated independently and then merged with the totals of the preceding blocks, so the only
    per-group window processes one row per block. ``inclusive`` includes the current row and any ties on position.
    ``block`` overrides the default block index, for use with sparse positions. ``df`` is read twice.
    """
    agg_types = (
        (sums, F.sum, _add),
        (minima, F.min, F.least),
        (maxima, F.max, F.greatest),
    )
    agg_specs = [
        (name, value, agg_fn, merge_fn)
        for exprs, agg_fn, merge_fn in agg_types
        for name, value in (exprs or {}).items()
    ]
    block_key = [*group_cols, "_block"]
    with_block_df = df.withColumn(
        "_block", block_index(df, position) if block is None else block
    )

    preceding_blocks_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_totals_df = (
        with_block_df.groupBy(*block_key)
        .agg(*[agg_fn(value).alias(name) for name, value, agg_fn, _ in agg_specs])
        .select(
            *block_key,
            F.struct(
                *[
                    agg_fn(name).over(preceding_blocks_window).alias(name)
                    for name, _, agg_fn, _ in agg_specs
                ]
            ).alias("_before"),
        )
    )

    block_window = Window.partitionBy(*block_key).orderBy(position)
    if not inclusive:
        block_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        with_block_df.withColumns(
            {
                name: agg_fn(value).over(block_window)
                for name, value, agg_fn, _ in agg_specs
            }
        )
        .join(preceding_totals_df, block_key)
        .withColumns(
            {
                name: merge_fn(F.col(name), F.col("_before")[name])
                for name, _, _, merge_fn in agg_specs
            }
        )
        .drop("_block", "_before")
    )


def propagate_block_state(
    blocks_df: DataFrame,
    group_cols: Sequence[str],
    order_by: Column | str,
    transition_fn: Callable,
    initial_state: object,
    output_ddl: str,
) -> DataFrame:
    """Replace the ``effect`` column with the state at the start of each block, named and typed by ``output_ddl``.

    Use this for state that no window aggregate can express. Each group starts in ``initial_state``, and
    ``transition_fn(state, effect)`` returns the state after one block. All rows of a group stream through a
    single task, so they should be block summaries.
    """
    output_field = StructType.fromDDL(output_ddl)[0]
    output_name = output_field.name
    arrow_type = to_arrow_type(output_field.dataType)
    passthrough_schema = blocks_df.drop("effect").schema

    def compute_entry_states(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_group = state = None
        for batch in batches:
            entry_states = []
            for group, effect in zip(
                batch["_group"].to_pylist(), batch["effect"].to_pylist()
            ):
                if group != current_group:
                    current_group, state = group, initial_state
                entry_states.append(state)
                state = transition_fn(state, effect)
            yield batch.select(passthrough_schema.names).append_column(
                output_name, pa.array(entry_states, arrow_type)
            )

    sorted_df = (
        blocks_df.repartition(*group_cols)
        .sortWithinPartitions(*group_cols, order_by)
        .withColumn("_group", F.struct(*group_cols))
    )
    return sorted_df.mapInArrow(
        compute_entry_states, StructType([*passthrough_schema, output_field])
    )


def _serialize_arrow(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.CompressedOutputStream(sink, "zstd") as compressed, pa.ipc.new_stream(
        compressed, batch.schema
    ) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def map_matches(
    df: DataFrame, func: Callable, schema: StructType, tasks: int
) -> DataFrame:
    """Apply ``func`` like ``mapInArrow``, passing it all rows of each match ordered by their unique ``seq``.

    Blocks are sorted independently across ``tasks`` partitions, then shuffled as compressed Arrow payloads of a
    few bytes per row. The task that processes a match sorts only the payloads and deserializes one at a time.
    """

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            block_keys, data_batch = np.column_stack(
                [batch["match_id"], batch["_block"]]
            ), batch.drop_columns("_block")
            block_starts = np.flatnonzero(
                np.r_[True, (block_keys[1:] != block_keys[:-1]).any(axis=1)]
            )
            payloads = [
                _serialize_arrow(data_batch[start:end])
                for start, end in pairwise([*block_starts, len(batch)])
            ]
            yield batch.select(["match_id", "seq"]).take(block_starts).append_column(
                "parcel", pa.array(payloads)
            )

    def deserialize_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for payload in batch["parcel"]:
                yield from pa.ipc.open_stream(
                    pa.input_stream(payload.as_buffer(), "zstd")
                )

    return (
        df.withColumn("_block", block_index(df, "seq"))
        .repartition(tasks, "match_id", "_block")
        .sortWithinPartitions("match_id", "seq")
        .mapInArrow(serialize_blocks, "match_id bigint, seq bigint, parcel binary")
        .repartition(get_shuffle_partitions(df), "match_id")
        .sortWithinPartitions("match_id", "seq")
        .mapInArrow(lambda batches: func(deserialize_blocks(batches)), schema)
    )


def reverse_position(position: Column | str) -> Column:
    """Invert a position so that :func:`with_running_aggregates` scans in descending order."""
    return F.bitwise_not(position)


def join_next_span(
    df: DataFrame, spans_df: DataFrame, group_cols: Sequence[str], position: Column
) -> DataFrame:
    """As-of join: add ``next_start``, the ``first_seq`` of the first span that ends at or after ``position``.

    Spans within a group must not overlap. There is no limit on their length or their distance from ``position``.
    """
    span_ends_df = spans_df.select(
        *group_cols,
        F.col("last_seq").alias("_position"),
        F.col("first_seq").alias("_start"),
    )
    combined_df = df.withColumn("_position", position).unionByName(
        span_ends_df, allowMissingColumns=True
    )
    backfilled_df = with_running_aggregates(
        combined_df,
        group_cols,
        reverse_position("_position"),
        minima={"next_start": F.col("_start")},
    )
    return backfilled_df.where(F.col("_start").isNull()).drop("_position", "_start")
