"""Infer match settings from gameplay, for logs that do not include them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylab import rules
from rallylab.functions.chunks import chunk_id, count_set_bits, seq_mask
from rallylab.functions.court import vertical_speed
from rallylab.functions.motion import is_serve
from rallylab.operators import flight
from rallylab.operators.rounds import steps, with_rounds


def _blocker_evidence(frames: DataFrame) -> DataFrame:
    has_blocker = F.col("blocker_y") == rules.BLOCKER_Y
    chunks_df = frames.groupBy("match_id", chunk_id()).agg(
        seq_mask().alias("all"), seq_mask(has_blocker).alias("blocked")
    )
    return chunks_df.groupBy("match_id").agg(
        count_set_bits("all").alias("frame_count"),
        count_set_bits("blocked").alias("blocker_frames"),
    )


def _shot_evidence(frames: DataFrame) -> DataFrame:
    """Count sliced and plain returns per match, and find the most frequent valid serve speed.

    A return is counted only if slicing would have changed the ball's horizontal velocity.
    """
    changes_df = steps(frames, *flight.SCENE_COLUMNS, "serving_side").where(
        flight.velocity_changed() | is_serve()
    )
    slicing_enabled_df = with_rounds(changes_df, frames).withColumn(
        "difficulty", F.lit(rules.NORMAL)
    )
    is_informative = ~F.col("at_wall") & (F.col("expected_vx") != F.col("in_vx"))
    is_plausible_serve = is_serve() & vertical_speed().between(
        *rules.SETTING_RANGES["init_vel"]
    )
    return (
        flight.with_slices(flight.with_contacts(slicing_enabled_df))
        .groupBy("match_id")
        .agg(
            F.count_if(
                is_informative & (F.col("ball_vx") == F.col("expected_vx"))
            ).alias("sliced_returns"),
            F.count_if(is_informative & (F.col("ball_vx") == F.col("in_vx"))).alias(
                "plain_returns"
            ),
            F.mode(F.when(is_plausible_serve, vertical_speed()), True)
            .cast("int")
            .alias("init_vel"),
        )
    )


def infer_settings(frames: DataFrame) -> DataFrame:
    """Infer each match's ``difficulty`` and ``init_vel`` by majority vote, and return the supporting counts.

    A match is HARD if most frames have a blocker. Otherwise it is EASY if moving paddles mostly failed to slice, and
    NORMAL if they sliced. The serve speed is the most frequent valid value, with ties going to the lowest. A setting
    is null if there is no evidence for it. Duplicate frames are counted once.
    """
    sliced_returns = F.col("sliced_returns")
    plain_returns = F.col("plain_returns")
    difficulty = (
        F.when(2 * F.col("blocker_frames") > F.col("frame_count"), rules.HARD)
        .when(plain_returns > sliced_returns, rules.EASY)
        .when(sliced_returns > 0, rules.NORMAL)
    )
    return (
        _blocker_evidence(frames)
        .join(_shot_evidence(frames), "match_id", "left")
        .fillna(0, ["sliced_returns", "plain_returns"])
        .select(
            "match_id",
            difficulty.alias("difficulty"),
            "init_vel",
            "frame_count",
            "blocker_frames",
            sliced_returns,
            plain_returns,
        )
    )
