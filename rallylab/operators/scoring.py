"""Compute running scores and match results from round outcomes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallylab import rules
from rallylab.functions.numbers import wide
from rallylab.functions.results import player_rank, player_status
from rallylab.functions.sides import (
    explode_sides,
    opponent_column,
    side_column,
    points_for_side,
)
from rallylab.operators.sequences import (
    join_spans,
    with_running_aggregates,
    run_length,
    run_length_encode,
)
from rallylab.operators.settings import with_settings_skew_safe

_SCORE_COLUMN_SIDES = {"score_1p": "1P", "score_2p": "2P"}


def get_round_ends(frames: DataFrame, *columns: str) -> DataFrame:
    """Return the last frame of every complete round, with ``seq``, ``round_length``, ``outcome`` and ``columns``.

    Scoring needs only these frames. The filter is pushed down to the scan, so in-play frames are never shuffled.
    """
    round_ends_df = frames.where(F.col("status").isin(*rules.OUTCOMES))
    renamed_cols = F.col("frame").alias("round_length"), F.col("status").alias(
        "outcome"
    )
    return round_ends_df.select("match_id", "seq", *renamed_cols, *columns).distinct()


def _with_points(round_ends_df: DataFrame) -> DataFrame:
    """Add each round's own points, and set ``opener`` (the match's first round) to the round itself."""
    point_cols = {
        name: points_for_side(side) for name, side in _SCORE_COLUMN_SIDES.items()
    }
    return round_ends_df.withColumns(
        {**point_cols, "opener": F.struct("seq", "outcome")}
    )


def _scores_before_round() -> dict[str, Column]:
    return {
        name: F.col(name) - points_for_side(side)
        for name, side in _SCORE_COLUMN_SIDES.items()
    }


def _with_running_scores(
    points_df: DataFrame, settings: DataFrame, *names: str
) -> DataFrame:
    """Accumulate points into running scores and add ``match_end``, which is null for rounds after the match ended."""
    sums = {name: F.col(name) for name in _SCORE_COLUMN_SIDES}
    scored_df = with_running_aggregates(
        points_df, ["match_id"], "seq", sums=sums, minima={"opener": F.col("opener")}
    )
    target = F.col("game_over_score")
    already_ended = F.when(
        target > 0, F.greatest(*_scores_before_round().values()) >= target
    ).otherwise(
        (target == 0)
        & (F.col("opener.outcome") != rules.DRAW)
        & (F.col("opener.seq") < F.col("seq"))
    )
    match_end = F.when(
        ~already_ended, (F.col("score_1p") == target) | (F.col("score_2p") == target)
    )
    return with_settings_skew_safe(
        scored_df, settings, "game_over_score", *names, log=points_df
    ).withColumn("match_end", match_end)


def truncate_at_match_end(scored_df: DataFrame) -> DataFrame:
    truncated_df = scored_df.where(F.col("match_end").isNotNull()).drop("opener")
    return truncated_df.withColumns(
        {name: F.col(name).cast("int") for name in _SCORE_COLUMN_SIDES}
    )


def score_rounds(
    round_ends_df: DataFrame, settings: DataFrame, *names: str
) -> DataFrame:
    """Add the running score, ``match_end`` and the named settings, and drop rounds after the match ended.

    A match ends when a score *equals* the target. A negative target is therefore never reached, and a target of 0
    is reached only by the loser of the first round.
    """
    return truncate_at_match_end(
        _with_running_scores(_with_points(round_ends_df), settings, *names)
    )


def score_rounds_incrementally(
    round_ends_df: DataFrame, superseded_df: DataFrame, settings: DataFrame
) -> DataFrame:
    """Score each match's latest rounds without reading earlier ones, keeping rounds after the match ended.

    ``superseded_df`` is this function's previous output for the same range of rounds. Each match resumes from the
    score before its first superseded row, or from zero if it has none.
    """
    initial_scores_df = superseded_df.groupBy("match_id").agg(
        F.lit(-(1 << 63)).alias("seq"),
        *[F.min(score).alias(name) for name, score in _scores_before_round().items()],
        F.min("opener").alias("opener"),
    )
    points_df = _with_points(round_ends_df).unionByName(
        initial_scores_df, allowMissingColumns=True
    )
    return (
        _with_running_scores(points_df, settings)
        .where(F.col("outcome").isNotNull())
        .drop("game_over_score")
    )


def with_scores(df: DataFrame, frames: DataFrame) -> DataFrame:
    """Add the score as of each row's ``seq``. Scores keep accumulating after the match ends."""
    spans_df = with_running_aggregates(
        run_length_encode(frames, "status"),
        ["match_id"],
        "first_seq",
        sums={
            name: points_for_side(side, "status") * run_length()
            for name, side in _SCORE_COLUMN_SIDES.items()
        },
    ).withColumnRenamed("status", "_status")
    remaining_frames = F.col("last_seq") - F.col("seq")
    score_cols = {
        name: F.col(name) - points_for_side(side, "_status") * remaining_frames
        for name, side in _SCORE_COLUMN_SIDES.items()
    }
    return (
        join_spans(df, spans_df)
        .withColumns(score_cols)
        .drop("_status", "first_seq", "last_seq")
    )


def leading_side() -> Column:
    """Return the side with the higher score, or null if the scores are tied."""
    score_diff = F.col("score_1p") - F.col("score_2p")
    return F.when(score_diff > 0, "1P").when(score_diff < 0, "2P")


def compute_match_results(frames: DataFrame, settings: DataFrame) -> DataFrame:
    """Return one row per finished match with its final scores, last round length and final ball velocity."""
    final_rounds_df = score_rounds(
        get_round_ends(frames, "ball_vx", "ball_vy"), settings
    ).where("match_end")
    return final_rounds_df.select(
        "match_id",
        *_SCORE_COLUMN_SIDES,
        F.col("round_length").alias("frame_used"),
        "ball_vx",
        "ball_vy",
    )


def compute_player_results(results_df: DataFrame) -> DataFrame:
    """Explode each match result into one row per side, with its rank, status and a one-line summary."""
    score = side_column("score_{}")
    opponent_score = opponent_column("score_{}")
    winner = F.coalesce(leading_side(), F.lit(rules.NO_WINNER))
    return results_df.withColumn("side", explode_sides()).select(
        "match_id",
        "side",
        score.alias("score"),
        player_rank(score, opponent_score).alias("player_rank"),
        player_status(score, opponent_score).alias("player_status"),
        winner.alias("winner"),
        "frame_used",
        "ball_vx",
        "ball_vy",
        F.format_string(
            "%s wins! Final score: %d-%d", winner, *_SCORE_COLUMN_SIDES
        ).alias("summary"),
    )


def summarize_comebacks(scored_df: DataFrame) -> DataFrame:
    """Return the winner's largest deficit, lead changes and match points survived for each finished match with a winner."""
    leader = F.col("leader")
    leaders_df = with_running_aggregates(
        scored_df.withColumn("leader", leading_side()),
        ["match_id"],
        "seq",
        maxima={"last_lead": F.when(leader.isNotNull(), F.struct("seq", "leader"))},
        inclusive=False,
    )
    score_diff = F.col("score_1p") - F.col("score_2p")
    match_point_counts = [
        F.count_if(
            F.col(name) - points_for_side(side) == wide("game_over_score") - 1
        ).alias(f"match_points_{side.lower()}")
        for name, side in _SCORE_COLUMN_SIDES.items()
    ]
    matches_df = leaders_df.groupBy("match_id").agg(
        F.bool_or("match_end").alias("finished"),
        *[F.max(name).alias(name) for name in _SCORE_COLUMN_SIDES],
        F.count("*").alias("rounds"),
        F.max(-score_diff).alias("deficit_1p"),
        F.max(score_diff).alias("deficit_2p"),
        F.count_if(leader != F.col("last_lead.leader")).alias("lead_changes"),
        *match_point_counts,
    )
    max_deficit = F.greatest(side_column("deficit_{}", "winner"), F.lit(0))
    return (
        matches_df.withColumn("winner", leading_side())
        .where(F.col("finished") & F.col("winner").isNotNull())
        .select(
            "match_id",
            "winner",
            *_SCORE_COLUMN_SIDES,
            "rounds",
            max_deficit.alias("max_deficit"),
            (max_deficit > 0).alias("comeback"),
            "lead_changes",
            opponent_column("match_points_{}", "winner").alias("match_points_survived"),
        )
    )
