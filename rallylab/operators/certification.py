"""Certify the reported results of hosted matches against the rules, match settings and replays."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallylab import rules
from rallylab.functions.court import vertical_speed
from rallylab.functions.numbers import wide
from rallylab.functions.text import first_failed_check
from rallylab.operators.settings import validate_settings

CERTIFIED = "CERTIFIED"


def _is_speed_feasible() -> Column:
    """Check that the final vertical speed is consistent with the speed-ups since some possible serve frame."""
    round_length = wide("frame_used")
    latest_serve = F.least(round_length - 1, F.lit(rules.FORCED_SERVE_FRAME))
    min_speedups, max_speedups = (
        F.floor((round_length - serve_frame) / rules.SPEEDUP_PERIOD)
        for serve_frame in (latest_serve, 1)
    )
    return (latest_serve >= 1) & (vertical_speed() - F.col("init_vel")).between(
        min_speedups, max_speedups
    )


def certify_matches(
    players: DataFrame, reported: DataFrame, replayed: DataFrame, settings: DataFrame
) -> DataFrame:
    """Return the first failed check, or ``CERTIFIED``, for each match in ``reported`` or ``replayed``.

    ``players`` holds the two rows of each match's current document, and ``replayed`` holds each replay's ``verdict``.
    """
    columns_1p = {name: name for name in ("doc_id", "frame_used", "ball_vx", "ball_vy")}
    columns_1p |= {"score_1p": "score", "score_2p": "opponent_score"}
    results_df = players.groupBy("match_id").agg(
        *[
            F.max(F.when(F.col("side") == "1P", F.col(source))).alias(name)
            for name, source in columns_1p.items()
        ],
        F.bool_and("consistent").alias("consistent"),
    )
    is_draw = F.col("score_1p") == F.col("score_2p")
    checks = {
        "NO_RESULT": F.col("doc_id").isNotNull(),
        "BAD_SETTINGS": F.col("valid"),
        "OFF_TARGET": F.greatest("score_1p", "score_2p") == F.col("game_over_score"),
        "BAD_RANKS": F.col("consistent"),
        "INCOMPLETE": F.forall(
            F.array("frame_used", "ball_vx", "ball_vy"), F.isnotnull
        ),
        "BAD_SPEED": _is_speed_feasible(),
        "BAD_DRAW": ~is_draw
        | (F.least(F.abs(wide("ball_vx")), vertical_speed()) > rules.DRAW_SPEED),
        "REPLAY_DIFFERS": ~F.col("replay_verdict")
        .isin("SCORE_DIFFERS", "FRAME_DIFFERS")
        .eqNullSafe(True),
    }
    verdict = F.coalesce(first_failed_check(checks), F.lit(CERTIFIED)).alias("verdict")
    return (
        reported.select("match_id")
        .distinct()
        .join(results_df, "match_id", "left")
        .join(
            replayed.select("match_id", F.col("verdict").alias("replay_verdict")),
            "match_id",
            "full",
        )
        .join(validate_settings(settings), "match_id", "left")
        .select(
            "match_id",
            "doc_id",
            "score_1p",
            "score_2p",
            "frame_used",
            "replay_verdict",
            verdict,
        )
    )
