"""Segment matches into rounds and link consecutive frames within a round."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rallylab import rules
from rallylab.functions.chunks import (
    CHUNK_KEY,
    chunk_id,
    chunk_offset,
    chunk_start_seq,
    in_mask,
    seq_mask,
)
from rallylab.functions.court import is_live
from rallylab.functions.numbers import wide
from rallylab.operators.relational import hint_hash_join_if_small
from rallylab.operators.sequences import (
    block_index,
    join_spans,
    run_length,
    run_length_encode,
    with_previous,
)
from rallylab.operators.settings import with_settings

ROUND_KEY = ["match_id", "round_no"]


def steps(frames: DataFrame, *columns: Column | str, depth: int = 1) -> DataFrame:
    """Return deduplicated frames with their predecessor's columns as ``prev_<name>``; see :func:`with_previous`.

    A predecessor is the live row one ``seq`` and one ``frame`` earlier. There is none after a missing frame or at
    the start of a round, so nothing is inferred across gaps or round boundaries.
    """
    return with_previous(
        frames,
        "frame",
        is_live().alias("live"),
        *columns,
        depth=depth,
        link=_is_round_continuation,
    )


def _is_round_continuation(earlier: Column, later: Column) -> Column:
    return earlier["live"] & (earlier["frame"].cast("long") + 1 == later["frame"])


def encode_frame_runs(frames: DataFrame, *columns: Column | str) -> DataFrame:
    """Run-length encode frames: in each run, ``columns`` are constant and ``frame`` goes from first_frame to last_frame."""
    runs_df = run_length_encode(
        frames, (wide("frame") - chunk_offset()).alias("_origin"), *columns
    )
    frame_bounds = {
        f"{bound}_frame": F.col(f"{bound}_seq") - chunk_start_seq() + F.col("_origin")
        for bound in ("first", "last")
    }
    return runs_df.withColumns(
        {name: frame.cast("int") for name, frame in frame_bounds.items()}
    ).drop("_origin")


def expand_frame_runs(runs_df: DataFrame) -> DataFrame:
    """Explode frame runs back into one row per frame, with ``seq`` and ``frame``."""
    return (
        runs_df.withColumn("seq", F.explode(F.sequence("first_seq", "last_seq")))
        .withColumn(
            "frame",
            (F.col("seq") - F.col("first_seq") + F.col("first_frame")).cast("int"),
        )
        .drop("first_seq", "last_seq", "first_frame", "last_frame")
    )


def _is_round_boundary(window: WindowSpec) -> Column:
    """Return whether a new round starts between the previous row and this one; null for the first row."""
    previous_ended = F.lag("status").over(window) != rules.ALIVE
    return previous_ended | (F.col("first_frame") <= F.lag("last_frame").over(window))


def encode_round_runs(
    frames: DataFrame,
    *columns: Column | str,
    settings: DataFrame | None = None,
    names: Sequence[str] = (),
) -> DataFrame:
    """Return frame runs with their ``status``, ``round_no`` and an ``opens_round`` flag.

    A round starts at the beginning of a match, after any status other than alive, and wherever ``frame`` does not
    increase. Rounds are numbered within each block, then offset using a window over one summary row per block.
    The settings columns in ``names`` are joined to these summary rows, which avoids a separate pass over the frames.
    """
    runs_df = encode_frame_runs(
        frames, "status", F.when(~is_live(), F.col("seq")).alias("_alone"), *columns
    )
    block_window = Window.partitionBy("match_id", "block").orderBy("first_seq")
    numbered_df = (
        runs_df.withColumn("block", block_index(frames, "first_seq"))
        .withColumn("_breaks", _is_round_boundary(block_window))
        .withColumn("_nth", F.count_if("_breaks").over(block_window))
    )

    match_window = Window.partitionBy("match_id").orderBy("block")
    blocks_df = (
        numbered_df.groupBy("match_id", "block")
        .agg(
            F.max("_nth").alias("inner"),
            F.min_by("first_frame", "first_seq").alias("first_frame"),
            F.max_by("last_frame", "first_seq").alias("last_frame"),
            F.max_by("status", "first_seq").alias("status"),
        )
        .withColumn("_opens", F.coalesce(_is_round_boundary(match_window), F.lit(True)))
        .withColumn(
            "_first",
            F.sum(F.col("inner") + F.col("_opens").cast("int")).over(match_window)
            - F.col("inner"),
        )
        .select("match_id", "block", "_opens", "_first")
    )
    if names:
        blocks_df = with_settings(blocks_df, settings, *names)
    return (
        numbered_df.join(blocks_df, ["match_id", "block"])
        .withColumn("round_no", (F.col("_first") + F.col("_nth")).cast("int"))
        .withColumn("opens_round", F.coalesce("_breaks", "_opens"))
        .drop("_alone", "_breaks", "_nth", "_opens", "_first")
    )


def with_round_numbers(frames: DataFrame) -> DataFrame:
    """Return each frame with its ``round_no`` and a ``round_start`` flag."""
    runs_df = encode_round_runs(frames).withColumn(
        "start_seq", F.when(F.col("opens_round"), F.col("first_seq"))
    )
    round_start = F.col("seq").eqNullSafe(F.col("start_seq")).alias("round_start")
    return expand_frame_runs(runs_df).select(
        "match_id", "seq", "round_no", round_start, "frame", "status"
    )


def get_numbered_round_ends(frames: DataFrame) -> DataFrame:
    """Return the ``round_no``, last ``seq``, ``round_length`` and ``outcome`` of every complete round."""
    round_ends_df = encode_round_runs(frames).where(
        F.col("status").isin(*rules.OUTCOMES)
    )
    rename_map = {"last_seq": "seq", "last_frame": "round_length", "status": "outcome"}
    return round_ends_df.select(*ROUND_KEY, *rename_map).withColumnsRenamed(rename_map)


def _round_aggregates() -> list[Column]:
    return [
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
        F.sum(run_length()).alias("logged_frames"),
        F.max("last_frame").alias("round_length"),
        F.min(F.when(F.col("ball_served"), F.col("first_frame"))).alias("serve_frame"),
        F.max_by("status", "first_seq").alias("outcome"),
    ]


def summarize(frames: DataFrame) -> DataFrame:
    """Return one row per round, complete or not, with its ``seq`` range, length, serve, outcome and final velocity."""
    rounds_df = (
        encode_round_runs(frames, "ball_served", "serving_side")
        .groupBy(*ROUND_KEY)
        .agg(
            *_round_aggregates(), F.min_by("serving_side", "first_seq").alias("server")
        )
    )
    # Velocity changes on every bounce and would fragment the runs, so join it after the aggregation.
    velocity_cols = F.col("ball_vx").alias("final_vx"), F.col("ball_vy").alias(
        "final_vy"
    )
    velocities_df = frames.groupBy("match_id", chunk_id(), *velocity_cols).agg(
        seq_mask().alias("mask")
    )
    joined_df = hint_hash_join_if_small(
        rounds_df.select("*", chunk_id("last_seq"))
    ).join(velocities_df, CHUNK_KEY)
    return joined_df.where(in_mask("mask", "last_seq")).select(
        *ROUND_KEY,
        *("first_seq", "last_seq", "logged_frames", "round_length"),
        *("server", "serve_frame", "outcome", "final_vx", "final_vy"),
        F.col("outcome").isin(*rules.OUTCOMES).alias("complete"),
    )


def build_round_spans(
    frames: DataFrame, settings: DataFrame | None = None, *names: str
) -> DataFrame:
    """Split rounds into per-chunk spans, with the settings columns in ``names``, for a range join with frames.

    Each span has its round's ``round_no``, ``serve_frame``, ``round_length``, ``round_end_seq`` and ``outcome``.
    """
    runs_df = encode_round_runs(frames, "ball_served", settings=settings, names=names)
    segments_df = runs_df.groupBy(*ROUND_KEY, "block", *names).agg(*_round_aggregates())
    round_window = Window.partitionBy(*ROUND_KEY)
    return segments_df.select(
        *ROUND_KEY,
        "first_seq",
        "last_seq",
        F.min("serve_frame").over(round_window).alias("serve_frame"),
        F.max("round_length").over(round_window).alias("round_length"),
        F.max("last_seq").over(round_window).alias("round_end_seq"),
        F.max_by("outcome", "last_seq").over(round_window).alias("outcome"),
        *names,
    ).withColumn(
        "chunk", F.explode(F.sequence(chunk_id("first_seq"), chunk_id("last_seq")))
    )


def with_rounds(
    df: DataFrame, frames: DataFrame, settings: DataFrame | None = None, *names: str
) -> DataFrame:
    """Add the :func:`build_round_spans` columns and the named settings to ``df``, whose rows come from ``frames``."""
    return join_spans(df, build_round_spans(frames, settings, *names)).drop(
        "first_seq", "last_seq"
    )
