"""Derive serves, speed-ups, and paddle and blocker movement from logged frames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylab import rules
from rallylab.functions import motion
from rallylab.functions.court import vertical_speed
from rallylab.functions.numbers import try_cast_int
from rallylab.functions.sides import explode_sides, side_column
from rallylab.operators.releases import CURRENT_RULE_BOOK, RuleBook
from rallylab.operators.replies import with_replies
from rallylab.operators.rounds import (
    ROUND_KEY,
    expand_frame_runs,
    encode_frame_runs,
    steps,
    with_rounds,
)
from rallylab.operators.sequences import with_running_aggregates
from rallylab.operators.settings import with_settings_skew_safe
from rallylab.workspace import materialize

BALL_COLUMNS = ("ball_x", "ball_y", "ball_vx", "ball_vy", "ball_served")
PADDLE_COLUMNS = ("platform_1p_x", "platform_2p_x")


def audit_serves(
    frames: DataFrame,
    actions: DataFrame,
    settings: DataFrame,
    rule_book: RuleBook = CURRENT_RULE_BOOK,
) -> DataFrame:
    """Return one row per frame in which the ball was served, with the result of each serve rule check."""
    serves_df = steps(frames, *BALL_COLUMNS, *PADDLE_COLUMNS, "serving_side").where(
        motion.is_serve()
    )
    enriched_df = with_replies(
        with_rounds(serves_df, frames, *rule_book.dated(settings, "init_vel")),
        actions,
        to_previous=True,
    )
    return enriched_df.select(
        "match_id",
        "seq",
        "round_no",
        F.col("serving_side").alias("server"),
        F.col("frame").alias("wait_frames"),
        motion.serve_direction().alias("direction"),
        motion.is_forced_serve().alias("forced"),
        *[
            check.alias(name)
            for name, check in motion.serve_checks(rule_book.rules()).items()
        ],
        motion.is_valid_serve(rule_book.rules()).alias("ok"),
    )


def compute_paddle_steps(frames: DataFrame, actions: DataFrame) -> DataFrame:
    """Return each paddle's actual and commanded step per frame, and its cumulative distance in the round."""
    steps_df = steps(frames, *PADDLE_COLUMNS).where(F.col("prev_seq").isNotNull())
    both_sides_df = with_replies(
        with_rounds(steps_df, frames), actions, to_previous=True
    ).select(
        *ROUND_KEY,
        "seq",
        *[
            motion.paddle_step(side).alias(f"step_{side.lower()}")
            for side in rules.SIDES
        ],
        *[
            motion.expected_paddle_step(side).alias(f"expected_{side.lower()}")
            for side in rules.SIDES
        ],
    )
    distances = {"distance_1p": F.abs("step_1p"), "distance_2p": F.abs("step_2p")}
    step = side_column("step_{}")
    expected_step = side_column("expected_{}")
    return (
        with_running_aggregates(
            materialize(both_sides_df), ROUND_KEY, "seq", sums=distances
        )
        .withColumn("side", explode_sides())
        .select(
            "match_id",
            "seq",
            "side",
            "round_no",
            try_cast_int(step).alias("step"),
            expected_step.alias("expected_step"),
            (step == expected_step).alias("ok"),
            side_column("distance_{}").alias("distance"),
        )
    )


def compute_blocker_steps(
    frames: DataFrame, settings: DataFrame, rule_book: RuleBook = CURRENT_RULE_BOOK
) -> DataFrame:
    """Return the blocker's step and direction per frame of hard matches, and whether its movement is valid."""
    steps_df = steps(frames.where(F.col("blocker_x").isNotNull()), "blocker_x", depth=2)
    step = motion.frame_delta("blocker_x")
    game_rules = rule_book.rules()
    return (
        with_settings_skew_safe(
            steps_df, *rule_book.dated(settings, "difficulty"), log=frames
        )
        .select(
            "match_id",
            "seq",
            "frame",
            "blocker_x",
            try_cast_int(step).alias("step"),
            F.when(step < 0, "LEFT")
            .when(step > 0, "RIGHT")
            .otherwise("STILL")
            .alias("direction"),
            ((step != 0) & motion.is_blocker_at_wall(game=game_rules)).alias("turns"),
            motion.is_valid_blocker_motion(game_rules).alias("ok"),
        )
        .where(F.col("ok").isNotNull())
    )


def audit_speedups(
    frames: DataFrame, settings: DataFrame, rule_book: RuleBook = CURRENT_RULE_BOOK
) -> DataFrame:
    """Return one row per logged frame on which a speed-up was due, with the expected and logged speeds."""
    speeds_df = expand_frame_runs(encode_frame_runs(frames, "ball_vy"))
    game_rules = rule_book.rules()
    return (
        with_rounds(speeds_df, frames, *rule_book.dated(settings, "init_vel"))
        .where(motion.speedup_number(game_rules).isNotNull())
        .select(
            "match_id",
            "seq",
            "round_no",
            "frame",
            motion.speedup_number(game_rules).alias("speedup_no"),
            try_cast_int(motion.expected_speed(game_rules)).alias("expected_speed"),
            try_cast_int(vertical_speed()).alias("speed"),
            motion.is_valid_speedup(game_rules).alias("ok"),
        )
    )
