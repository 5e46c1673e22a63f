"""Reconcile reported results with replays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile_with_results(last_screens: DataFrame, scores: DataFrame) -> DataFrame:
    """Return one verdict per replayed match, comparing its last screen's captions with its current final score."""
    replay_df = last_screens.select(
        "match_id",
        F.col("seq").alias("last_seq"),
        *[
            F.col(name).alias(f"replay_{name}")
            for name in ("frame", "score_1p", "score_2p")
        ],
    )
    reported_df = scores.select(
        "match_id",
        "frame_used",
        *[F.col(name).alias(f"reported_{name}") for name in ("score_1p", "score_2p")],
    )
    is_same_score = F.array("replay_score_1p", "replay_score_2p") == F.array(
        "reported_score_1p", "reported_score_2p"
    )
    verdict = (
        F.when(F.col("reported_score_1p").isNull(), "NO_RESULT")
        .when(
            F.col("replay_score_1p").isNull() | F.col("replay_score_2p").isNull(),
            "UNREADABLE",
        )
        .when(~is_same_score, "SCORE_DIFFERS")
        .when(F.col("frame_used") != F.col("replay_frame"), "FRAME_DIFFERS")
        .otherwise("AGREES")
    )
    return replay_df.join(reported_df, "match_id", "left").withColumn(
        "verdict", verdict
    )
