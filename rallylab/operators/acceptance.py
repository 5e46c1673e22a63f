"""Pass/fail acceptance checks for releasing an agent, computed from its trial match logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylab import rules
from rallylab.functions import motion
from rallylab.functions.court import expected_status
from rallylab.functions.sides import explode_sides, side_column
from rallylab.operators.motion import PADDLE_COLUMNS
from rallylab.operators.replies import with_replies
from rallylab.operators.rounds import (
    expand_frame_runs,
    encode_frame_runs,
    steps,
    with_rounds,
)
from rallylab.operators.settings import AGENT_COLUMNS, with_agent_name, with_settings
from rallylab.operators.timing import frame_rates

MIN_COMPLETE_ROUNDS = 2
TRIAL_SETTINGS = {"difficulty": rules.HARD, "init_vel": 7, "fps": 60}


def check_functionality(
    frames: DataFrame, actions: DataFrame, settings: DataFrame
) -> DataFrame:
    """Check, per agent and side, that the agent makes an unforced serve, moves its paddle and completes enough rounds."""
    ends_round = F.col("status").isin(*rules.OUTCOMES).alias("ends_round")
    steps_df = with_replies(
        steps(frames, *PADDLE_COLUMNS, "ball_served", "serving_side", ends_round),
        actions.where(F.col("action").isin(*rules.SERVES)),
        to_previous=True,
    ).withColumn("forced", F.when(motion.is_serve(), motion.is_forced_serve()))

    count_exprs = []
    for side in rules.SIDES:
        is_serving = F.col("serving_side") == side
        count_exprs += [
            F.count_if(is_serving & ~F.col("forced")).alias(
                f"own_serves_{side.lower()}"
            ),
            F.count_if(is_serving & F.col("forced")).alias(
                f"forced_serves_{side.lower()}"
            ),
            F.count_if(motion.paddle_step(side) != 0).alias(f"moves_{side.lower()}"),
        ]
    match_counts_df = steps_df.groupBy("match_id").agg(
        F.count_if("ends_round").alias("complete_rounds"), *count_exprs
    )

    passed = (
        (F.col("own_serves") > 0)
        & (F.col("moves") > 0)
        & (F.col("complete_rounds") >= MIN_COMPLETE_ROUNDS)
    )
    return (
        with_agent_name(
            with_settings(match_counts_df, settings, *AGENT_COLUMNS).withColumn(
                "side", explode_sides()
            )
        )
        .groupBy("agent", "side")
        .agg(
            F.count("*").alias("match_count"),
            F.sum("complete_rounds").alias("complete_rounds"),
            *[
                F.sum(side_column(name + "_{}")).alias(name)
                for name in ("own_serves", "forced_serves", "moves")
            ],
        )
        .withColumn("passed", passed)
    )


def check_stability(frames: DataFrame, settings: DataFrame) -> DataFrame:
    """Check the frame rate, round completion, speed-ups and draws of each match played with ``TRIAL_SETTINGS``."""
    is_draw_due = F.col("draw_due")
    draw_due_expr = (expected_status() == rules.DRAW).alias("draw_due")
    round_frames_df = with_rounds(
        expand_frame_runs(
            encode_frame_runs(frames, "status", "ball_vy", draw_due_expr)
        ),
        frames,
        settings,
        "init_vel",
    )
    match_counts_df = round_frames_df.groupBy("match_id").agg(
        F.count("*").alias("frame_count"),
        (F.max("round_no") - F.count_if(F.col("status").isin(*rules.OUTCOMES))).alias(
            "broken_rounds"
        ),
        F.count(motion.speedup_number()).alias("speedups_due"),
        F.count_if(~motion.is_valid_speedup()).alias("speedups_wrong"),
        F.count_if(is_draw_due).alias("draws_due"),
        F.count_if(is_draw_due != (F.col("status") == rules.DRAW)).alias("draws_wrong"),
    )

    trials_df = with_settings(frame_rates(frames, settings), settings, *TRIAL_SETTINGS)
    for name, value in TRIAL_SETTINGS.items():
        trials_df = trials_df.where(F.col(name) == value)
    error_count = (
        F.col("broken_rounds") + F.col("speedups_wrong") + F.col("draws_wrong")
    )
    return match_counts_df.join(trials_df, "match_id").select(
        *("match_id", "frame_count", "frame_rate", "slow", "broken_rounds"),
        *("speedups_due", "speedups_wrong", "draws_due", "draws_wrong"),
        (F.col("slow").eqNullSafe(False) & (error_count == 0)).alias("passed"),
    )
