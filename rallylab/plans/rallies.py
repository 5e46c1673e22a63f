"""Rally analysis jobs: how points are played, won and lost.

When ``rules_table`` is given, each match is evaluated against the rules of the release in effect at its start time.
"""

from pyspark.sql import DataFrame, SparkSession

from rallylab.operators import (
    landing,
    release_effects,
    releases,
    replies,
    shots,
    states,
)
from rallylab.sources.catalog import read_table, read_tables
from rallylab.sources.tables import publish
from rallylab.workspace import run_folder


def rally_shots(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules_table: str | None = None,
) -> DataFrame:
    """Split each rally into shots, label each shot with its outcome, and write the result."""
    logs = read_tables(spark, data_dir, "frames", "match_settings")
    shots_df = shots.extract_shots(
        *logs, book=releases.load_rule_book_or_current(spark, rules_table)
    )
    return publish(
        shots_df.select(*shots.SHOT_COLUMNS), f"{run_folder(spark, out_dir)}/shots"
    )


def return_rate_by_speed(
    spark: SparkSession, data_dir: str, rules_table: str | None = None
) -> DataFrame:
    """Compute each agent's return rate by ball speed, to show where it starts to miss."""
    logs = read_tables(spark, data_dir, "frames", "match_settings")
    return shots.compute_return_rates(
        *logs, releases.load_rule_book_or_current(spark, rules_table)
    )


def slice_effectiveness(
    spark: SparkSession, data_dir: str, rules_table: str | None = None
) -> DataFrame:
    """Compare how often boosted, reversed and flat returns win the point."""
    logs = read_tables(spark, data_dir, "frames", "match_settings")
    return shots.summarize_slice_outcomes(
        *logs, releases.load_rule_book_or_current(spark, rules_table)
    )


def serve_advantage(
    spark: SparkSession, data_dir: str, rules_table: str | None = None
) -> DataFrame:
    """Compute the server's win rate by difficulty, side, direction and whether the serve was forced."""
    logs = read_tables(spark, data_dir, "frames", "actions", "match_settings")
    return shots.summarize_serve_outcomes(
        *logs, releases.load_rule_book_or_current(spark, rules_table)
    )


def blocker_impact(
    spark: SparkSession, data_dir: str, rules_table: str | None = None
) -> DataFrame:
    """Report how often each agent's shots hit the blocker, and the effect on points won and lost."""
    logs = read_tables(spark, data_dir, "frames", "match_settings")
    return shots.summarize_blocker_outcomes(
        *logs, releases.load_rule_book_or_current(spark, rules_table)
    )


def longest_rallies(
    spark: SparkSession, data_dir: str, places: int = 10, rules_table: str | None = None
) -> DataFrame:
    """List the top rounds by return count for each difficulty, with their position in the log."""
    logs = read_tables(spark, data_dir, "frames", "match_settings")
    return shots.find_longest_rounds(
        *logs, places, releases.load_rule_book_or_current(spark, rules_table)
    )


def compare_rule_versions(
    spark: SparkSession, data_dir: str, rules_table: str | None = None
) -> DataFrame:
    """Compare the odds of a miss across releases, controlling for agent and ball speed.

    If ``rules_table`` is omitted, a sample table with two paddle sizes is used.
    """
    logs = read_tables(spark, data_dir, "frames", "match_settings")
    return release_effects.compare_miss_odds(
        *logs, releases.load_rule_book(spark, rules_table)
    )


def reaction_delays(
    spark: SparkSession, data_dir: str, rules_table: str | None = None
) -> DataFrame:
    """Measure how many frames each agent takes to move its paddle after the opponent's shot."""
    logs = read_tables(spark, data_dir, "frames", "match_settings")
    return shots.compute_reaction_times(
        *logs, releases.load_rule_book_or_current(spark, rules_table)
    )


def command_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each agent's command run lengths and how often it jitters between left and right."""
    return replies.command_runs_per_agent(
        *read_tables(spark, data_dir, "actions", "match_settings")
    )


def miss_clips(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract and write the last 30 frames before each miss, with the losing side's observations and actions."""
    clips = landing.clips_before_misses(
        *read_tables(spark, data_dir, "frames", "actions", "match_settings")
    )
    return publish(clips, f"{run_folder(spark, out_dir)}/clips")


def landing_prediction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error between the predicted and actual landing points, by difficulty and time to arrival."""
    return landing.prediction_errors(
        *read_tables(spark, data_dir, "frames", "match_settings")
    )


def ball_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a heatmap of ball positions for each difficulty."""
    return states.heatmap(*read_tables(spark, data_dir, "frames", "match_settings"))


def distinct_states_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct game state counts, to show whether more play still adds new states."""
    return states.distinct_states(
        *read_tables(spark, data_dir, "frames", "match_settings")
    )


def rally_state_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the value of ball and paddle states to each side from logged play."""
    return states.state_values(read_table(spark, data_dir, "frames"))
