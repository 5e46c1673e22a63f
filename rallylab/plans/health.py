"""Data quality jobs that measure the completeness, consistency and timeliness of the logs."""

from pyspark.sql import DataFrame, SparkSession

from rallylab.operators import gaps, lateness, reconcile, replies, timing
from rallylab.operators.settings import validate_settings
from rallylab.rules import LEARNED_AGENT
from rallylab.sources import replays, results, scenes
from rallylab.sources.catalog import read_table, read_tables


def validate_match_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in default match parameters and list those that are out of range."""
    return validate_settings(read_table(spark, data_dir, "match_settings"))


def log_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each match's missing frame ranges and how many frames can be backfilled from raw observation lines."""
    frames, lines = read_tables(spark, data_dir, "frames", "scene_lines")
    return gaps.find_recoverable_gaps(
        frames, scenes.accepted(scenes.parse_lines(lines))
    )


def reply_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reply coverage and the number of unusable replies per match and side."""
    return replies.compute_reply_coverage(
        *read_tables(spark, data_dir, "frames", "actions", "key_presses")
    )


def reconcile_replays_with_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each replayed match's reported result with the last screen of its replay."""
    screens, documents = read_tables(spark, data_dir, "replays", "result_docs")
    return reconcile.reconcile_with_results(
        replays.last_screens(screens), results.current_scores(documents)
    )


def match_frame_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each match's frames per second and flag matches well below their target rate."""
    return timing.frame_rates(*read_tables(spark, data_dir, "frames", "match_settings"))


def frame_rate_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods within each match where the frame rate dropped well below the target."""
    return timing.find_slow_periods(
        *read_tables(spark, data_dir, "frames", "match_settings")
    )


def frame_interval_percentiles(
    spark: SparkSession, data_dir: str, learned_agent: str = LEARNED_AGENT
) -> DataFrame:
    """Estimate daily frame interval percentiles for matches with and without the learned agent."""
    return timing.interval_percentiles(
        *read_tables(spark, data_dir, "frames", "match_settings"), learned_agent
    )


def reply_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate reply latency percentiles per agent, and count the replies that take longer than one frame."""
    return timing.latency_percentiles(
        *read_tables(spark, data_dir, "frames", "actions", "match_settings")
    )


def choose_stream_delay(
    spark: SparkSession,
    data_dir: str,
    delays: tuple[int, ...] = (0, 60, 600, 3_600, 86_400, 604_800),
    trigger_seconds: int = 30,
    tolerance: float = 0.01,
) -> DataFrame:
    """Estimate the late data dropped at each watermark delay from actual arrival times, and recommend a delay."""
    parsed = scenes.parse_lines(
        read_table(spark, data_dir, "scene_lines"), "received_at"
    )
    observations = lateness.with_lateness(
        parsed.where(parsed.reason.isNull()), trigger_seconds
    )
    return lateness.estimate_watermark_losses(observations, delays, tolerance)
