"""Agent win/loss records and rankings, computed from final match scores."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rallylab.functions.clock import utc_date
from rallylab.functions.results import wilson_lower_bound
from rallylab.functions.sides import explode_sides, opponent_column, side_column
from rallylab.operators.relational import join_lookup
from rallylab.operators.settings import AGENT_COLUMNS, with_agent_name, with_settings
from rallylab.workspace import materialize

RECENT_FORM_DAYS = 7


def build_appearances(scores: DataFrame, settings: DataFrame) -> DataFrame:
    """Return one row per match and side with a named agent.

    Rows include ``agent``, ``opponent``, ``score``, ``opponent_score`` and ``difficulty``.
    """
    per_side_df = with_settings(
        scores, settings, "difficulty", *AGENT_COLUMNS
    ).withColumn("side", explode_sides())
    side_relative_cols = {
        "opponent": opponent_column("agent_{}"),
        "score": side_column("score_{}"),
        "opponent_score": opponent_column("score_{}"),
    }
    return with_agent_name(per_side_df).withColumns(side_relative_cols)


def head_to_head_results(scores: DataFrame, settings: DataFrame) -> DataFrame:
    """Return appearances against a different named agent. Self-play is excluded as it does not measure strength."""
    return build_appearances(scores, settings).where(
        F.col("agent") != F.col("opponent")
    )


def _is_win() -> Column:
    return F.col("score") > F.col("opponent_score")


def record_count_columns() -> dict[str, Column]:
    """Return the per-appearance expressions that are summed to produce an agent's win/loss record."""
    score = F.col("score")
    opponent_score = F.col("opponent_score")
    metrics = {
        "played": F.lit(1),
        "wins": _is_win(),
        "draws": score == opponent_score,
        "losses": score < opponent_score,
        "points_for": score,
        "points_against": opponent_score,
    }
    return {name: value.cast("long") for name, value in metrics.items()}


def records(appearances: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate appearances into :func:`record_count_columns` totals, ``win_rate`` and ``last_played`` per group."""
    return appearances.groupBy(*group_cols).agg(
        *[F.sum(value).alias(name) for name, value in record_count_columns().items()],
        F.avg(_is_win().cast("int")).alias("win_rate"),
        F.max("ended_at").alias("last_played"),
    )


def win_rates(scores: DataFrame, settings: DataFrame) -> DataFrame:
    """Return each agent's record per side and overall (``BOTH``), flagging win rates above 50%."""
    with_rollup_df = build_appearances(scores, settings).withColumn(
        "side", F.explode(F.array("side", F.lit("BOTH")))
    )
    return records(with_rollup_df, "agent", "side").select(
        "agent",
        "side",
        "played",
        "wins",
        "draws",
        "losses",
        "win_rate",
        (F.col("win_rate") > 0.5).alias("above_half"),
    )


def leaderboard(appearances: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` agents per difficulty, ranked by the Wilson lower bound of their win rate.

    Spark applies the limit on ``place`` within every task before the shuffle, so the window stays small.
    """
    rank_window = Window.partitionBy("difficulty").orderBy(
        F.desc("lower_bound"), "agent"
    )
    return (
        records(appearances, "difficulty", "agent")
        .where(F.col("wins") > 0)
        .withColumn("lower_bound", wilson_lower_bound(F.col("wins"), F.col("played")))
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .select(
            "difficulty", "place", "agent", "played", "wins", "win_rate", "lower_bound"
        )
    )


def daily_performance(appearances: DataFrame) -> DataFrame:
    """Compute each agent's daily results, rolling seven-day results and end-of-day win streak."""
    daily_key = ["agent", "play_date"]
    sort_key = F.struct("ended_at", "match_id").alias("order")
    matches_df = materialize(
        appearances.select(
            "agent",
            utc_date("ended_at").alias("play_date"),
            sort_key,
            _is_win().alias("won"),
        )
    )
    daily_totals_df = matches_df.groupBy(*daily_key).agg(
        F.count("*").alias("played"),
        F.count_if("won").alias("wins"),
        F.max(F.when(~F.col("won"), F.col("order"))).alias("last_setback"),
    )
    is_after_last_non_win = F.col("last_setback").isNull() | (
        F.col("order") > F.col("last_setback")
    )
    daily_streaks_df = (
        join_lookup(matches_df, daily_totals_df, daily_key, "order")
        .groupBy(*daily_key, "played", "wins")
        .agg(F.count_if(is_after_last_non_win).alias("closing_wins"))
    )

    cumulative_window = Window.partitionBy("agent").orderBy(F.unix_date("play_date"))
    rolling_window = cumulative_window.rangeBetween(1 - RECENT_FORM_DAYS, 0)
    wins_before_streak = F.when(
        F.col("wins") < F.col("played"), F.col("all_wins") - F.col("closing_wins")
    ).otherwise(0)
    return daily_streaks_df.withColumn(
        "all_wins", F.sum("wins").over(cumulative_window)
    ).select(
        *daily_key,
        "played",
        "wins",
        F.sum("played").over(rolling_window).alias("played_7d"),
        F.sum("wins").over(rolling_window).alias("wins_7d"),
        (
            F.sum("wins").over(rolling_window) / F.sum("played").over(rolling_window)
        ).alias("win_rate_7d"),
        (F.col("all_wins") - F.max(wins_before_streak).over(cumulative_window)).alias(
            "win_streak"
        ),
    )
