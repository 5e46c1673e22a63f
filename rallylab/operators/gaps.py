"""Detect frames that are missing from the log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylab.functions.court import is_live
from rallylab.operators.rounds import encode_frame_runs
from rallylab.operators.sequences import (
    join_next_span,
    with_running_aggregates,
    run_length,
)
from rallylab.schemas import FRAME_KEY
from rallylab.workspace import materialize


def find_seq_gaps(frames: DataFrame) -> DataFrame:
    """Return each range of missing ``seq`` values from 0 to a match's maximum, and whether a round began in it."""
    runs_df = encode_frame_runs(
        frames.where(F.col("seq") >= 0), is_live().alias("live")
    )
    run_end = F.struct("last_seq", "last_frame", "live")
    with_previous_df = with_running_aggregates(
        runs_df, ["match_id"], "first_seq", maxima={"before": run_end}, inclusive=False
    )
    is_same_round = F.col("before.live") & (
        F.col("first_frame") > F.col("before.last_frame")
    )
    return with_previous_df.select(
        "match_id",
        F.coalesce(F.col("before.last_seq") + 1, F.lit(0)).alias("first_seq"),
        (F.col("first_seq") - 1).alias("last_seq"),
        (~is_same_round.eqNullSafe(True)).alias("crosses_round"),
    ).where(run_length() > 0)


def find_recoverable_gaps(frames: DataFrame, delivered_frames: DataFrame) -> DataFrame:
    """Return the gaps in ``frames``, each with the number of frames that ``delivered_frames`` can backfill."""
    gaps_df = materialize(find_seq_gaps(frames))
    recoverable_counts_df = (
        join_next_span(
            materialize(delivered_frames.select(*FRAME_KEY).distinct()),
            gaps_df,
            ["match_id"],
            F.col("seq"),
        )
        .where(F.col("next_start") <= F.col("seq"))
        .groupBy("match_id", F.col("next_start").alias("first_seq"))
        .count()
    )
    return gaps_df.join(
        recoverable_counts_df, ["match_id", "first_seq"], "left"
    ).select(
        "match_id",
        F.col("first_seq").alias("first_missing"),
        F.col("last_seq").alias("last_missing"),
        run_length().alias("missing_frames"),
        "crosses_round",
        F.coalesce("count", F.lit(0)).alias("recoverable"),
    )
