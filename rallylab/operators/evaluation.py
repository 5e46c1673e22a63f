"""Agent performance metrics from scored rounds, and agreement metrics between two sets of commands."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rallylab import rules
from rallylab.functions.commands import rule_command
from rallylab.functions.sides import (
    explode_sides,
    opponent_column,
    side_column,
    round_winner,
)
from rallylab.operators.examples import label_with_replies
from rallylab.operators.motion import BALL_COLUMNS, PADDLE_COLUMNS
from rallylab.operators.scoring import get_round_ends, score_rounds
from rallylab.operators.settings import AGENT_COLUMNS, with_agent_name


def _rounds_by_side(frames: DataFrame, settings: DataFrame) -> DataFrame:
    scored_df = score_rounds(
        get_round_ends(frames), settings, "difficulty", *AGENT_COLUMNS
    )
    return with_agent_name(scored_df.withColumn("side", explode_sides())).withColumns(
        {
            "missed": F.coalesce(round_winner() != F.col("side"), F.lit(False)).cast(
                "int"
            ),
            "won_match": F.col("match_end")
            & (side_column("score_{}") > opponent_column("score_{}")),
        }
    )


def build_agent_report(
    frames: DataFrame,
    settings: DataFrame,
    group_cols: Sequence[str] = ("agent", "difficulty"),
) -> DataFrame:
    """Aggregate round length, misses and win rate by any of agent, difficulty, side and match_id."""
    return (
        _rounds_by_side(frames, settings)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("rounds"),
            F.sum("round_length").alias("total_frames"),
            F.avg("round_length").alias("mean_round_length"),
            F.sum("missed").alias("misses"),
            F.avg("missed").alias("misses_per_round"),
            F.count_if("match_end").alias("finished"),
            F.count_if("won_match").alias("wins"),
        )
        .withColumn("win_rate", F.try_divide("wins", "finished"))
    )


def compare_agents(
    frames: DataFrame, settings: DataFrame, candidate: str, baseline: str
) -> DataFrame:
    """Check, per difficulty, whether ``candidate`` beats ``baseline`` on round length, miss rate and head-to-head wins."""

    def agent_mean(agent: str, column: str) -> Column:
        return F.avg(F.when(F.col("agent") == agent, F.col(column)))

    def compare_metric(column: str, metric: str) -> list[Column]:
        candidate_mean = agent_mean(candidate, column)
        baseline_mean = agent_mean(baseline, column)
        return [
            candidate_mean.alias(f"candidate_{metric}"),
            baseline_mean.alias(f"baseline_{metric}"),
            (candidate_mean - baseline_mean).alias(f"{metric}_diff"),
        ]

    is_head_to_head = (
        F.col("match_end")
        & (F.col("agent") == candidate)
        & (opponent_column("agent_{}") == baseline)
    )
    criteria = {
        "longer_rounds": F.col("round_length_diff") > 0,
        "fewer_misses": F.col("miss_rate_diff") < 0,
        "wins_majority": F.col("duel_win_rate") > 0.5,
    }
    return (
        _rounds_by_side(frames, settings)
        .where(F.col("agent").isin(candidate, baseline))
        .groupBy("difficulty")
        .agg(
            *compare_metric("round_length", "round_length"),
            *compare_metric("missed", "miss_rate"),
            F.count_if(is_head_to_head).alias("duels"),
            F.count_if(is_head_to_head & F.col("won_match")).alias("duel_wins"),
        )
        .withColumn("duel_win_rate", F.try_divide("duel_wins", "duels"))
        .withColumns(criteria)
        .withColumn(
            "accepted",
            F.forall(F.array(*criteria), lambda passed: passed.eqNullSafe(True)),
        )
    )


def summarize_round_lengths(frames: DataFrame, settings: DataFrame) -> DataFrame:
    """Roll up round length and draws by difficulty and serve speed, with subtotals and a grand total.

    The exact median merges counts per distinct length, so its state does not grow with the number of rounds.
    """
    grain = F.when(F.grouping("difficulty") == 1, "total").when(
        F.grouping("init_vel") == 1, "difficulty"
    )
    report_df = (
        score_rounds(get_round_ends(frames), settings, "difficulty", "init_vel")
        .rollup("difficulty", "init_vel")
        .agg(
            grain.otherwise("setting").alias("grain"),
            F.count("*").alias("rounds"),
            F.count_if(F.col("outcome") == rules.DRAW).alias("draws"),
            F.avg("round_length").alias("mean_length"),
            F.median("round_length").alias("median_length"),
            F.max("round_length").alias("max_length"),
        )
    )
    return report_df.select(
        "grain", *[name for name in report_df.columns if name != "grain"]
    )


def build_confusion_matrix(
    pairs: DataFrame,
    group_cols: Sequence[str],
    actual_col: str,
    predicted_col: str,
    weight: Column,
) -> DataFrame:
    """Build the 5x5 confusion matrix of actual vs. predicted commands for each group, including empty cells.

    Each cell has ``examples``, its row total ``label_examples``, its ``row_share`` and its group's ``accuracy``.
    """
    cell_key = F.struct(actual_col, predicted_col)
    counts_df = pairs.groupBy(*group_cols, actual_col, predicted_col).agg(
        F.sum(weight).alias("examples")
    )
    cell_maps_df = counts_df.groupBy(*group_cols).agg(
        F.map_from_entries(F.collect_list(F.struct(cell_key, "examples"))).alias(
            "cells"
        )
    )
    all_commands = F.explode(F.array(*map(F.lit, rules.COMMANDS)))
    group_window = Window.partitionBy(*group_cols)
    correct_count = F.when(
        F.col(actual_col) == F.col(predicted_col), F.col("examples")
    ).otherwise(0)
    return (
        cell_maps_df.withColumn(actual_col, all_commands)
        .withColumn(predicted_col, all_commands)
        .select(
            *group_cols,
            actual_col,
            predicted_col,
            F.coalesce(F.try_element_at("cells", cell_key), F.lit(0)).alias("examples"),
        )
        .withColumn(
            "label_examples",
            F.sum("examples").over(Window.partitionBy(*group_cols, actual_col)),
        )
        .withColumn("row_share", F.try_divide("examples", "label_examples"))
        .withColumn(
            "accuracy",
            F.sum(correct_count).over(group_window)
            / F.sum("examples").over(group_window),
        )
    )


def compute_baseline_agreement(frames: DataFrame, actions: DataFrame) -> DataFrame:
    """Return the confusion matrix of logged commands vs. the rule-based baseline's commands, per side."""
    labelled_df = label_with_replies(
        frames, actions, columns=(*BALL_COLUMNS, *PADDLE_COLUMNS, "serving_side")
    )
    pairs_df = labelled_df.select(
        "side",
        F.col("action").alias("logged_action"),
        rule_command().alias("rule_action"),
    )
    return build_confusion_matrix(
        pairs_df, ["side"], "logged_action", "rule_action", F.lit(1)
    ).drop("label_examples")
