"""Reconstruct matches from a *recording*: raw game records with no match id, sequence number or timestamp.

Match boundaries depend on the score, and the score depends on where the match started, which would normally require
a sequential scan. However, there are few possible scores below the target. Each block of records is therefore
reduced to a state transition for every possible entry score. Chaining the transitions gives each block its actual
entry state, so all blocks can be numbered in parallel. Records are shuffled by block and stay in the JVM; the Python
UDFs receive only a few integers per round.
"""

from collections.abc import Sequence
from functools import partial, reduce
from itertools import accumulate, product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rallylab import rules
from rallylab.functions.sides import points_for_side
from rallylab.operators.sequences import block_index, propagate_block_state
from rallylab.workspace import materialize

REQUIRED_COLUMNS = ("frame", "status", "serving_side")
DERIVED_KEY_COLUMNS = (
    "match_no",
    "round_no",
    "seq",
    "score_1p",
    "score_2p",
    "match_end",
)

_ROUND_STATE_TYPE = "array<bigint>"


class _RoundState(NamedTuple):
    """State at the start of a round. ``match_start`` is the offset of the match's first record from the block start."""

    match_no: int = 0
    round_no: int = 0
    match_start: int = 0
    score_1p: int = 0
    score_2p: int = 0


def _start_round(
    target: int, before: _RoundState, opening: Sequence[int]
) -> _RoundState:
    """Return the next round's state. ``opening`` holds its offset, a new-match flag and the previous round's points."""
    offset, is_restart, point_1p, point_2p = opening
    scores = before.score_1p + point_1p, before.score_2p + point_2p
    if is_restart or target in scores:
        return _RoundState(before.match_no + 1, 1, offset)
    return _RoundState(
        before.match_no, before.round_no + 1, before.match_start, *scores
    )


def _compute_block_transition(target: int, openings: Sequence) -> list[list[int]]:
    """Return the block's exit state for every possible entry score, counting matches and rounds from zero."""
    entry_states = (
        _RoundState(0, 0, 0, *scores) for scores in product(range(target), repeat=2)
    )
    return [
        list(reduce(partial(_start_round, target), openings, entry))
        for entry in entry_states
    ]


def _apply_block_transition(
    target: int, entry: _RoundState, effect: dict
) -> _RoundState:
    """Apply a block's transition to its entry state and return the entry state of the next block."""
    exit_state = _RoundState(*effect["exits"][entry.score_1p * target + entry.score_2p])
    if not exit_state.match_no:
        exit_state = exit_state._replace(
            round_no=entry.round_no + exit_state.round_no, match_start=entry.match_start
        )
    return exit_state._replace(
        match_no=entry.match_no + exit_state.match_no,
        match_start=exit_state.match_start - effect["size"],
    )


def _rounds(target: int, entry: Sequence[int], openings: Sequence) -> list[list[int]]:
    """Return the state of the round in progress at the block start, then of each round that starts in the block."""
    return list(
        map(
            list,
            accumulate(
                openings, partial(_start_round, target), initial=_RoundState(*entry)
            ),
        )
    )


def _with_round_starts(
    blocked_df: DataFrame, partition_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Add ``_place`` (offset in the block), ``_opening`` (set on round starts) and ``_opened`` (their running count)."""
    block_key = [*partition_cols, "_block"]
    record = F.struct(*REQUIRED_COLUMNS)
    last_records_df = blocked_df.groupBy(*block_key).agg(
        F.max_by(record, order_col).alias("_last")
    )
    boundaries_df = last_records_df.select(
        *block_key,
        F.lag("_last")
        .over(Window.partitionBy(*partition_cols).orderBy("_block"))
        .alias("_border"),
    )

    block_window = Window.partitionBy(*block_key).orderBy(order_col)
    previous = F.col("_before")
    points = [
        F.coalesce(points_for_side(side, "_before.status"), F.lit(0))
        for side in rules.SIDES
    ]
    is_1p_turn = previous["status"].isin(*rules.OUTCOMES) & (
        previous["serving_side"] == "2P"
    )
    is_restart = previous.isNull() | (
        (F.col("frame") == 0) & (F.col("serving_side") == "1P") & ~is_1p_turn
    )
    is_round_start = (
        is_restart
        | (previous["status"] != rules.ALIVE)
        | (F.col("frame") <= previous["frame"])
    )
    return (
        blocked_df.join(materialize(boundaries_df), block_key)
        .withColumn("_before", F.coalesce(F.lag(record).over(block_window), "_border"))
        .withColumn("_place", F.row_number().over(block_window) - 1)
        .withColumn(
            "_opening",
            F.when(
                is_round_start,
                F.array("_place", is_restart.eqNullSafe(True).cast("int"), *points),
            ),
        )
        .withColumn(
            "_opened",
            F.count("_opening").over(
                block_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
    )


def _derived_key_columns() -> list[Column]:
    state = _RoundState(
        *[
            F.col("_rounds")[F.col("_opened")][index]
            for index in range(len(_RoundState._fields))
        ]
    )
    score_1p = state.score_1p + points_for_side("1P", "status")
    score_2p = state.score_2p + points_for_side("2P", "status")
    return [
        state.match_no.alias("match_no"),
        state.round_no.cast("int").alias("round_no"),
        (F.col("_place") - state.match_start).alias("seq"),
        score_1p.cast("int").alias("score_1p"),
        score_2p.cast("int").alias("score_2p"),
    ]


def rebuild_matches(
    records: DataFrame,
    partition_cols: Sequence[str],
    order_cols: Sequence[str],
    target: int,
) -> DataFrame:
    """Add ``DERIVED_KEY_COLUMNS`` to records that have ``REQUIRED_COLUMNS``, replacing any that already exist.

    ``partition_cols`` identify a recording. ``order_cols`` must uniquely order its records, and the last one must be
    an integer column. A match starts at the beginning of the recording, after a record that brings a score to
    ``target``, and wherever 1P is about to serve out of turn in frame 0. Match and round numbers are 1-based, ``seq``
    is 0-based, and the scores include the current record.
    """
    min_target, max_target = rules.SETTING_RANGES["game_over_score"]
    if not min_target <= target <= max_target:
        raise ValueError(f"The target score must be from {min_target} to {max_target}.")
    block_key = [*partition_cols, "_block"]
    base_df = records.drop(*DERIVED_KEY_COLUMNS)
    blocked_df = base_df.withColumn(
        "_block",
        F.struct(*order_cols[:-1], block_index(records, order_cols[-1]).alias("block")),
    )
    flagged_df = _with_round_starts(blocked_df, partition_cols, order_cols[-1])

    block_aggs = F.sort_array(F.collect_list("_opening")).alias("_openings"), F.count(
        "*"
    ).alias("_size")
    blocks_df = materialize(flagged_df.groupBy(*block_key).agg(*block_aggs))
    exit_states_udf = F.udf(
        lambda openings: _compute_block_transition(target, openings),
        f"array<{_ROUND_STATE_TYPE}>",
    )
    transition = F.struct(
        exit_states_udf("_openings").alias("exits"), F.col("_size").alias("size")
    ).alias("effect")
    entry_states_df = propagate_block_state(
        blocks_df.select(*block_key, transition),
        partition_cols,
        "_block",
        partial(_apply_block_transition, target),
        _RoundState(),
        f"_entry {_ROUND_STATE_TYPE}",
    )
    round_states_udf = F.udf(
        lambda entry, openings: _rounds(target, entry, openings),
        f"array<{_ROUND_STATE_TYPE}>",
    )
    round_states_df = blocks_df.join(entry_states_df, block_key).select(
        *block_key, round_states_udf("_entry", "_openings").alias("_rounds")
    )

    keyed_df = flagged_df.join(round_states_df, block_key).select(
        *base_df.columns, *_derived_key_columns()
    )
    return keyed_df.withColumn(
        "match_end", F.greatest("score_1p", "score_2p") == target
    )
