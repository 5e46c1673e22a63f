"""Detect matches in which an agent deviated from its usual behavior."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from rallylab import rules
from rallylab.functions.chunks import count_set_bits
from rallylab.functions.commands import rule_command
from rallylab.functions.motion import paddle_step
from rallylab.functions.sides import explode_sides, side_column
from rallylab.operators.audit import check_rules
from rallylab.operators.examples import label_with_replies
from rallylab.operators.motion import BALL_COLUMNS, PADDLE_COLUMNS
from rallylab.operators.relational import with_columns_evaluated_once, join_lookup
from rallylab.operators.replies import key_presses_to_replies, command_runs_per_match
from rallylab.operators.rounds import steps
from rallylab.operators.settings import AGENT_COLUMNS, with_agent_name, with_settings
from rallylab.operators.timing import frame_rates, reply_latencies
from rallylab.workspace import materialize

PLAYER_KEY = ["match_id", "side"]
ANOMALY_THRESHOLD = 3.5
PRIOR_MATCHES = 3

# Behavior metrics per match and side, each mapped to its sampling noise (std dev) over _SAMPLING_NOISE_FRAMES frames.
# Without this noise term, short matches and very consistent agents would be flagged for insignificant differences.
_COMMAND_METRICS = {
    "move_share": 0.06,
    "switch_share": 0.03,
    "rule_agreement": 0.06,
    "log_latency": 0.1,
}
BEHAVIOR_METRICS = _COMMAND_METRICS | {"paddle_share": 0.06, "frame_pace": 0.05}
_SAMPLING_NOISE_FRAMES = 500
_IQR_TO_SIGMA_RATIO = 1.349


def compute_behavior_metrics(
    frames: DataFrame, actions: DataFrame, key_presses: DataFrame, settings: DataFrame
) -> DataFrame:
    """Compute ``frames``, ``replies`` and the ``BEHAVIOR_METRICS`` for both sides of every logged match.

    A metric is null if there is no data for it. Human players' key presses count as replies. A side with neither
    still gets the metrics based on paddle movement and frame timing.
    """
    key_replies_df = key_presses_to_replies(key_presses)
    move_rate_aggs = [
        F.avg((paddle_step(side) != 0).cast("int")).alias(f"moved_{side.lower()}")
        for side in rules.SIDES
    ]
    frame_metrics_df = (
        steps(frames, *PADDLE_COLUMNS)
        .groupBy("match_id")
        .agg(F.count("*").alias("frames"), *move_rate_aggs)
        .join(frame_rates(frames, settings), "match_id")
        .withColumn("side", explode_sides())
        .withColumns(
            {
                "paddle_share": side_column("moved_{}"),
                "frame_pace": F.try_divide("frame_rate", "target_fps"),
            }
        )
        .select(*PLAYER_KEY, "frames", "paddle_share", "frame_pace")
    )
    action_metrics_df = (
        label_with_replies(
            frames,
            actions,
            key_replies_df,
            columns=(*BALL_COLUMNS, *PADDLE_COLUMNS, "serving_side"),
        )
        .groupBy(*PLAYER_KEY)
        .agg(
            F.count("*").alias("replies"),
            F.avg(F.col("action").isin(*rules.MOVES).cast("int")).alias("move_share"),
            F.avg((F.col("action") == rule_command()).cast("int")).alias(
                "rule_agreement"
            ),
        )
    )
    runs_df = command_runs_per_match(actions).union(
        command_runs_per_match(key_replies_df)
    )
    switch_rate_df = runs_df.groupBy(*PLAYER_KEY).agg(
        (F.sum("runs") / F.sum("replies")).alias("switch_share")
    )
    latency_df = (
        reply_latencies(frames, actions)
        .groupBy(*PLAYER_KEY)
        .agg(F.avg(F.log("latency_us")).alias("log_latency"))
    )
    metrics_df = (
        frame_metrics_df.join(action_metrics_df, PLAYER_KEY, "left")
        .join(switch_rate_df, PLAYER_KEY, "left")
        .join(latency_df, PLAYER_KEY, "left")
    )
    return metrics_df.fillna(0, "replies")


def _robust_stats(trait: str) -> Column:
    """Aggregate a metric into its count, median and IQR-based spread, so outliers cannot skew their own baseline."""
    quartiles = F.percentile_approx(trait, [0.25, 0.5, 0.75])
    spread = (quartiles[2] - quartiles[0]) / _IQR_TO_SIGMA_RATIO
    return F.struct(
        F.count(trait).alias("matches"),
        quartiles[1].alias("median"),
        spread.alias("spread"),
    )


def _robust_z_score(trait: str, overall: Row) -> Column:
    """Return a struct of the metric's absolute robust z-score, its name, and its observed and baseline values."""
    agent_stats = F.col(f"usual_{trait}")
    other_matches = F.greatest(agent_stats["matches"] - 1, F.lit(0))
    agent_weight = other_matches / (other_matches + PRIOR_MATCHES)
    median = agent_weight * agent_stats["median"] + (1 - agent_weight) * F.lit(
        overall.median
    )
    variance = agent_weight * F.pow(agent_stats["spread"], 2) + (
        1 - agent_weight
    ) * F.pow(F.lit(overall.spread), 2)
    sample_size = F.greatest(
        "replies" if trait in _COMMAND_METRICS else "frames", F.lit(1)
    )
    noise_variance = BEHAVIOR_METRICS[trait] ** 2 * F.greatest(
        _SAMPLING_NOISE_FRAMES / sample_size, F.lit(1.0)
    )
    score = (F.abs(F.col(trait) - median) / F.sqrt(variance + noise_variance)).alias(
        "anomaly_score"
    )
    score_struct = F.struct(
        score,
        F.lit(trait).alias("trait"),
        F.col(trait).alias("observed"),
        median.alias("usual"),
    )
    return F.when(F.col(trait).isNotNull(), score_struct)


def score_anomalies(metrics_df: DataFrame) -> DataFrame:
    """Add each row's most anomalous metric for its ``agent`` as ``trait``, with ``anomaly_score``, ``observed`` and ``usual``.

    Each agent's baseline is shrunk towards the global baseline, which is weighted as ``PRIOR_MATCHES`` matches.
    An agent's first match is therefore compared with all agents. The score is null only if every metric is null.
    """
    baseline_aggs = [
        _robust_stats(name).alias(f"usual_{name}") for name in BEHAVIOR_METRICS
    ]
    top_anomaly = F.greatest(
        *map(_robust_z_score, BEHAVIOR_METRICS, metrics_df.agg(*baseline_aggs).first())
    )
    with_baselines_df = join_lookup(
        metrics_df,
        metrics_df.groupBy("agent").agg(*baseline_aggs),
        ["agent"],
        "match_id",
    )
    return with_columns_evaluated_once(with_baselines_df, worst=top_anomaly).select(
        *metrics_df.columns, "worst.*"
    )


def detect_anomalous_matches(
    frames: DataFrame, actions: DataFrame, key_presses: DataFrame, settings: DataFrame
) -> DataFrame:
    """Score every side of a logged match that has a named agent, and flag anomalies in matches with no rule violations.

    Matches with violations are already reported by the audit, so they are scored but not flagged. ``flagged`` is
    null where the score is null.
    """
    metrics_df = compute_behavior_metrics(frames, actions, key_presses, settings)
    violations_df = (
        check_rules(frames, actions, settings)
        .groupBy("match_id")
        .agg(count_set_bits("broken").alias("rule_violations"))
    )
    score = F.col("anomaly_score")
    return (
        score_anomalies(
            materialize(
                with_agent_name(with_settings(metrics_df, settings, *AGENT_COLUMNS))
            )
        )
        .join(violations_df, "match_id")
        .select(
            *(
                *PLAYER_KEY,
                "agent",
                "replies",
                "anomaly_score",
                "trait",
                "observed",
                "usual",
                "rule_violations",
            ),
            F.when(
                score.isNotNull(),
                (score > ANOMALY_THRESHOLD) & (F.col("rule_violations") == 0),
            ).alias("flagged"),
        )
    )
