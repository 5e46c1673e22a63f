"""Frame rate, frame interval and agent reply latency metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallylab import rules
from rallylab.functions.chunks import chunk_id, count_set_bits, seq_mask
from rallylab.functions.clock import MICROS_PER_SECOND, frame_rate, is_slow, utc_date
from rallylab.functions.sides import explode_sides, side_column
from rallylab.operators.examples import filter_live_frames
from rallylab.operators.sequences import with_running_aggregates, with_previous
from rallylab.operators.settings import (
    AGENT_COLUMNS,
    with_agent_name,
    with_settings_skew_safe,
    with_settings,
)
from rallylab.schemas import FRAME_KEY
from rallylab.workspace import materialize

SLOW_INTERVAL_FRAMES = 1.5
PERCENTILES = (50, 95, 99)
RANK_ACCURACY = 10_000


def _exceeds_frame_budget(duration_us: Column, budget_frames: float) -> Column:
    """Check whether a duration exceeds ``budget_frames`` frames at the match's ``fps``."""
    return duration_us.cast("double") * F.col("fps") > budget_frames * MICROS_PER_SECOND


def _percentile_aggregates(column_name: str) -> list[Column]:
    """Return approximate percentiles from one mergeable sketch (rank error 1/10,000) and the exact maximum."""
    percentiles = F.percentile_approx(
        column_name, [percent / 100 for percent in PERCENTILES], RANK_ACCURACY
    )
    return [
        *[
            percentiles[i].alias(f"p{percent}_us")
            for i, percent in enumerate(PERCENTILES)
        ],
        F.max(column_name).alias("max_us"),
    ]


def frame_rates(frames: DataFrame, settings: DataFrame) -> DataFrame:
    """Compute each match's frame rate and flag matches that run well below their target rate."""
    ts_us = F.unix_micros("ts")
    match_rates_df = (
        frames.groupBy("match_id", chunk_id())
        .agg(
            seq_mask(ts_us.isNotNull()).alias("timed"),
            F.min(ts_us).alias("first"),
            F.max(ts_us).alias("last"),
        )
        .groupBy("match_id")
        .agg(
            count_set_bits("timed").alias("timed_frames"),
            (F.max("last") - F.min("first")).alias("elapsed_us"),
        )
        .withColumn(
            "frame_rate", frame_rate(F.col("timed_frames"), F.col("elapsed_us"))
        )
    )
    return (
        with_settings(match_rates_df, settings, "fps")
        .withColumn("slow", is_slow(F.col("frame_rate"), F.col("fps")))
        .withColumnRenamed("fps", "target_fps")
    )


def frame_intervals(
    frames: DataFrame, settings: DataFrame, *setting_names: str
) -> DataFrame:
    """Return frames with a timestamped frame at ``seq - 1``, adding ``interval_us``, ``fps`` and the given settings."""
    frame_pairs_df = with_previous(frames.where(F.col("ts").isNotNull()), "ts").where(
        F.col("prev_seq").isNotNull()
    )
    intervals_df = frame_pairs_df.withColumn(
        "interval_us", F.unix_micros("ts") - F.unix_micros("prev_ts")
    )
    return with_settings_skew_safe(
        intervals_df, settings, "fps", *setting_names, log=frames
    )


def find_slow_periods(frames: DataFrame, settings: DataFrame) -> DataFrame:
    """Return one row per run of consecutive frames that each took over 1.5 times the target frame interval."""
    slow_frames_df = frame_intervals(frames, settings).where(
        _exceeds_frame_budget(F.col("interval_us"), SLOW_INTERVAL_FRAMES)
    )
    slow_frames_df = materialize(
        slow_frames_df.select(
            *FRAME_KEY, "interval_us", F.col("prev_ts").alias("began_at")
        )
    )
    return (
        with_running_aggregates(
            slow_frames_df, ["match_id"], "seq", sums={"nth": F.lit(1)}
        )
        .groupBy("match_id", (F.col("seq") - F.col("nth")).alias("spell"))
        .agg(
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.count("*").alias("slow_frames"),
            F.sum("interval_us").alias("duration_us"),
            F.max("interval_us").alias("worst_us"),
            F.min_by("began_at", "seq").alias("began_at"),
        )
        .drop("spell")
    )


def interval_percentiles(
    frames: DataFrame, settings: DataFrame, learned_agent: str
) -> DataFrame:
    """Compute frame interval percentiles per day and target frame rate, with and without the learned agent."""
    has_learned_agent = F.coalesce(
        F.array_contains(F.array(*AGENT_COLUMNS), learned_agent), F.lit(False)
    )
    return (
        frame_intervals(frames, settings, *AGENT_COLUMNS)
        .groupBy(
            utc_date("ts").alias("play_date"),
            F.col("fps").alias("target_fps"),
            has_learned_agent.alias("rf_playing"),
        )
        .agg(
            F.count("*").alias("interval_count"), *_percentile_aggregates("interval_us")
        )
    )


def reply_latencies(frames: DataFrame, actions: DataFrame) -> DataFrame:
    """Compute ``latency_us`` for each timestamped reply to a timestamped live frame.

    A single aggregation both pairs replies with their frames and deduplicates them.
    """
    ts_us = F.unix_micros("ts")
    reply_ts_cols = {
        f"replied_{side.lower()}": F.when(F.col("side") == side, ts_us)
        for side in rules.SIDES
    }
    timestamps_df = (
        filter_live_frames(frames)
        .select(*FRAME_KEY, ts_us.alias("shown"))
        .unionByName(
            actions.withColumns(reply_ts_cols).select(*FRAME_KEY, *reply_ts_cols),
            allowMissingColumns=True,
        )
        .groupBy(*FRAME_KEY)
        .agg(*[F.max(name).alias(name) for name in ("shown", *reply_ts_cols)])
    )
    return (
        timestamps_df.withColumn("side", explode_sides())
        .select(
            *FRAME_KEY,
            "side",
            (side_column("replied_{}") - F.col("shown")).alias("latency_us"),
        )
        .where(F.col("latency_us").isNotNull())
    )


def latency_percentiles(
    frames: DataFrame, actions: DataFrame, settings: DataFrame
) -> DataFrame:
    """Compute each agent's reply latency percentiles and count the replies that took longer than one frame."""
    latencies_df = with_settings_skew_safe(
        reply_latencies(frames, actions), settings, "fps", *AGENT_COLUMNS, log=frames
    )
    return (
        with_agent_name(latencies_df)
        .groupBy("agent")
        .agg(
            F.count("*").alias("replies"),
            F.count_if(_exceeds_frame_budget(F.col("latency_us"), 1.0)).alias(
                "overruns"
            ),
            *_percentile_aggregates("latency_us"),
        )
    )
