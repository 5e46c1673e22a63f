"""Measure frame lateness and estimate the data loss for candidate watermark delays.

A watermark trails the maximum event time of all earlier batches, so lateness is measured against that maximum rather
than the frame's own arrival time. An outage that delays all recorders equally loses nothing, while one clock that
runs ahead makes every other recorder late. Only one row per batch is ever sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallylab import rules
from rallylab.functions.clock import MICROS_PER_SECOND
from rallylab.functions.numbers import floor_to_multiple
from rallylab.operators.relational import join_lookup
from rallylab.operators.sequences import with_running_aggregates
from rallylab.schemas import FRAME_KEY
from rallylab.workspace import materialize


def with_lateness(arrivals: DataFrame, trigger_seconds: int) -> DataFrame:
    """Return one row per frame key with its ``ends_round`` flag and its lateness in microseconds, as ``behind``.

    ``arrivals`` are frames with a ``received_at`` column, grouped into micro-batches of ``trigger_seconds``. A frame is
    measured by its first arrival, but its duplicates still advance the watermark. Frames with a null event time are
    ignored, as they are in streaming, and frames in the first batch have zero lateness.
    """
    if trigger_seconds < 1:
        raise ValueError("trigger_seconds must be at least 1.")
    batch_id = (
        floor_to_multiple(F.unix_seconds("received_at"), trigger_seconds)
        / trigger_seconds
    ).cast("long")
    event_columns = {
        "batch": batch_id,
        "micros": F.unix_micros("ts"),
        "ends_round": F.col("status").isin(*rules.OUTCOMES),
    }
    events_df = materialize(
        arrivals.where(F.isnotnull("ts"))
        .withColumns(event_columns)
        .select(*FRAME_KEY, *event_columns)
    )

    batches_df = materialize(
        events_df.groupBy("batch").agg(
            F.max("micros").alias("micros"), F.lit(0).alias("stream")
        )
    )
    watermarks_df = with_running_aggregates(
        batches_df,
        ["stream"],
        "batch",
        maxima={"newest": F.col("micros")},
        inclusive=False,
    )
    joined_df = join_lookup(
        events_df,
        materialize(watermarks_df.select("batch", "newest")),
        ["batch"],
        spread_by="seq",
    )
    lateness = F.greatest(F.col("newest") - F.col("micros"), F.lit(0)).alias("behind")
    first_arrivals_df = joined_df.groupBy(*FRAME_KEY).agg(
        F.min(F.struct("batch", lateness, "ends_round")).alias("first")
    )
    return first_arrivals_df.select(*FRAME_KEY, "first.ends_round", "first.behind")


def estimate_watermark_losses(
    lateness_df: DataFrame, delays: Sequence[int], tolerance: float
) -> DataFrame:
    """Estimate, per delay in seconds, the frames and round ends a stream may drop and the matches it may misscore.

    ``lateness_df`` comes from :func:`with_lateness` and is scanned once for all delays. The shortest delay whose share
    of at-risk matches is within ``tolerance``, if any, is flagged as ``recommended``. The counts are upper bounds:
    watermarks have millisecond precision, and a stream may aggregate a late frame with on-time ones before applying
    the watermark.
    """
    delays, ends_round = sorted(set(delays)), F.col("ends_round")
    late_conditions = [F.col("behind") > delay * MICROS_PER_SECOND for delay in delays]
    match_counts_df = lateness_df.groupBy("match_id").agg(
        F.count("*").alias("size"),
        F.array(*[F.count_if(is_late) for is_late in late_conditions]).alias("frames"),
        F.array(
            *[F.count_if(is_late & ends_round) for is_late in late_conditions]
        ).alias("ends"),
    )

    def aggregate_losses(index: int) -> Column:
        late_frames = F.col("frames")[index]
        late_round_ends = F.col("ends")[index]
        return F.struct(
            F.lit(delays[index]).cast("long").alias("delay_seconds"),
            F.sum(late_frames).alias("late_frames"),
            (F.sum(late_frames) / F.sum("size")).alias("late_share"),
            F.sum(late_round_ends).alias("late_round_ends"),
            F.count_if(late_round_ends > 0).alias("matches_at_risk"),
            F.avg((late_round_ends > 0).cast("int")).alias("share_at_risk"),
        )

    totals_df = match_counts_df.agg(
        F.count("*").alias("matches"),
        F.array(*map(aggregate_losses, range(len(delays)))).alias("losses"),
    )
    recommended_delay = F.get(
        F.filter("losses", lambda loss: loss["share_at_risk"] <= tolerance), 0
    )["delay_seconds"]
    return (
        totals_df.where(F.col("matches") > 0)
        .select(F.inline("losses"), recommended_delay.alias("recommended"))
        .withColumn(
            "recommended", F.col("recommended").eqNullSafe(F.col("delay_seconds"))
        )
    )
