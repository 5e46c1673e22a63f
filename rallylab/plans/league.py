"""Jobs that rank agents using the result documents of hosted matches."""

from pyspark.sql import DataFrame, SparkSession

from rallylab.operators import graphs, ratings, standings
from rallylab.rules import BASELINE_AGENT
from rallylab.sources.catalog import read_tables
from rallylab.sources.results import current_scores


def _load_head_to_head_results(spark: SparkSession, data_dir: str) -> DataFrame:
    documents, settings = read_tables(spark, data_dir, "result_docs", "match_settings")
    return standings.head_to_head_results(current_scores(documents), settings)


def agent_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agent's win rate per side and overall, and flag whether it exceeds 50%."""
    documents, settings = read_tables(spark, data_dir, "result_docs", "match_settings")
    return standings.win_rates(current_scores(documents), settings)


def head_to_head_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the head-to-head record for every pair of agents that have played, from each agent's perspective."""
    return standings.records(
        _load_head_to_head_results(spark, data_dir), "agent", "opponent"
    )


def agent_leaderboard(
    spark: SparkSession, data_dir: str, places: int = 20
) -> DataFrame:
    """Rank the top agents at each difficulty, adjusting for small sample sizes."""
    return standings.leaderboard(_load_head_to_head_results(spark, data_dir), places)


def rolling_agent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agent's daily results, rolling seven-day win rate and winning streak."""
    return standings.daily_performance(_load_head_to_head_results(spark, data_dir))


def agent_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Bradley-Terry ratings for all agents on a common scale, accounting for opponent strength."""
    return ratings.fit_bradley_terry(_load_head_to_head_results(spark, data_dir))


def daily_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agent's daily Elo rating to track improvement over time."""
    return ratings.compute_daily_elo(_load_head_to_head_results(spark, data_dir))


def comparable_agent_groups(
    spark: SparkSession, data_dir: str, baseline: str = BASELINE_AGENT
) -> DataFrame:
    """Find connected components of agents with comparable ratings, and each agent's distance from the baseline."""
    return graphs.find_connected_components(
        _load_head_to_head_results(spark, data_dir), baseline
    )
