"""Append-only scores and results, emitted once no frame within the watermark delay can change them."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import timedelta
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallylab import rules
from rallylab.functions.chunks import CHUNK_SIZE, chunk_id, seq_bit
from rallylab.functions.sides import points_for_side
from rallylab.operators.scoring import leading_side
from rallylab.streaming.event_time import DELAY, ScoringJob, Tracker

# Maximum round ends buffered per session, so they are scored in seq order even if timestamps go backwards.
_MAX_REORDERED_ROUND_ENDS = 4096


class _RoundEnd(NamedTuple):
    seq: int
    micros: int
    point_1p: int
    point_2p: int

    def outcome(self) -> str:
        return (
            rules.DRAW
            if self.point_1p == self.point_2p
            else rules.WIN["1P" if self.point_1p else "2P"]
        )


@dataclass
class _ScoreState(Tracker):
    """Per-match score state. ``pending`` buffers round ends; those up to ``last_seq`` have already been scored."""

    STATE = f"{Tracker.STATE}, last_seq bigint"
    ROWS = "seq bigint, outcome string, score_1p int, score_2p int, match_end boolean"

    last_seq: int | None = None

    def take(self, rows: list[list[int]], watermark: float) -> None:
        self.pending = sorted({row[0]: row for row in self.pending + rows}.values())

    def advance(self, watermark: float, timeout_us: int) -> Iterator[tuple]:
        round_ends = [_RoundEnd(*row) for row in self.pending]
        num_ready = max(
            (
                index
                for index, end in enumerate(round_ends, 1)
                if end.micros < watermark
            ),
            default=0,
        )
        del self.pending[:num_ready]
        for end in round_ends[:num_ready]:
            if self.last_us is not None and end.micros > self.last_us + timeout_us:
                self.start_over()
            self.last_us = (
                end.micros if self.last_us is None else max(self.last_us, end.micros)
            )
            if not self.finished and (self.last_seq is None or end.seq > self.last_seq):
                self.last_seq = end.seq
                self.score(end.point_1p, end.point_2p)
                yield end.seq, end.outcome(), self.score_1p, self.score_2p, self.finished
        if not self.pending and self.last_us + timeout_us < watermark:
            self.start_over()

    def due(self, timeout_us: int) -> int | None:
        expiry_us = None if self.last_us is None else self.last_us + timeout_us
        return min((_RoundEnd(*row).micros for row in self.pending), default=expiry_us)


class SettledScores(ScoringJob):
    """Appends the score after each round, up to and including the match's final round. Rows are never updated.

    Only round-end frames are read. Each is buffered until the watermark passes it and then scored in ``seq`` order,
    so late data and clock jumps are tolerated as long as their sum stays within the delay. The state of a finished
    match only marks it as finished, and the state of any match expires after ``idle`` without a round end. A match
    that resumes after expiry is scored from zero.
    """

    TRACKER = _ScoreState
    SCHEMA = f"match_id bigint, {_ScoreState.ROWS}"
    IDLE = timedelta(hours=1)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: DataFrame,
        delay: timedelta = DELAY,
        idle: timedelta = IDLE,
    ):
        super().__init__(spark, path, settings, delay, idle)

    def _reduce(self, frames: DataFrame) -> DataFrame:
        values = F.array(
            "seq", "micros", *[points_for_side(side, "status") for side in rules.SIDES]
        )
        return frames.where(F.col("status").isin(*rules.OUTCOMES)).select(
            "match_id", "micros", values.alias("values")
        )


class _ChunkAggregate(NamedTuple):
    """Aggregate of one chunk's frames within one period, which is too short to contain a session gap.

    The last three fields are bitmasks.
    """

    match_id: int
    period: int
    chunk: int
    first_us: int
    last_us: int
    frames: int
    points_1p: int
    points_2p: int

    def ends(self) -> Iterator[list[int]]:
        for offset in range(CHUNK_SIZE if self.points_1p | self.points_2p else 0):
            if any(
                points := (self.points_1p >> offset & 1, self.points_2p >> offset & 1)
            ):
                yield [self.chunk * CHUNK_SIZE + offset, *points]


def _merge_chunk_aggregates(aggregates: np.ndarray) -> np.ndarray:
    """Merge the aggregates into one row per (match_id, period, chunk), sorted by that key."""
    aggregates = aggregates[np.lexsort(aggregates[:, 2::-1].T)]
    group_starts = np.flatnonzero(
        np.r_[True, (aggregates[1:, :3] != aggregates[:-1, :3]).any(axis=1)]
    )
    reducers = [np.minimum] * 4 + [np.maximum] + [np.bitwise_or] * 3
    return np.column_stack(
        [
            reducer.reduceat(column, group_starts)
            for reducer, column in zip(reducers, aggregates.T)
        ]
    )


def _merge_record_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        yield pa.record_batch(
            list(_merge_chunk_aggregates(np.column_stack(batch.columns)).T),
            names=list(_ChunkAggregate._fields),
        )


@dataclass
class _SessionState(Tracker):
    """Per-match session state.

    ``pending`` buffers chunk aggregates that may still receive duplicate frames. Older aggregates are retained only
    in the open session's totals.
    """

    STATE = f"{Tracker.STATE}, first_us bigint, frame_count bigint, ends array<array<bigint>>"
    ROWS = "first_us bigint, last_us bigint, frame_count bigint, score_1p int, score_2p int, finished boolean"

    first_us: int | None = None
    frame_count: int = 0
    ends: list[list[int]] = field(default_factory=list)

    def take(self, rows: list[list[int]], watermark: float) -> None:
        if on_time_rows := [
            row for row in rows if _ChunkAggregate(*row).last_us >= watermark
        ]:
            self.pending = _merge_chunk_aggregates(
                np.array(self.pending + on_time_rows)
            ).tolist()

    def advance(self, watermark: float, timeout_us: int) -> Iterator[tuple]:
        aggregates, self.pending = (
            sorted(
                map(_ChunkAggregate._make, self.pending), key=lambda agg: agg.first_us
            ),
            [],
        )
        for aggregate in aggregates:
            if not self.pending:
                yield from self._close_before(
                    min(aggregate.first_us, watermark), timeout_us
                )
            if (aggregate.period + 1) * timeout_us > watermark:
                self.pending.append(list(aggregate))
            else:
                self._add(aggregate)
        if not self.pending:
            yield from self._close_before(watermark, timeout_us)

    def _add(self, aggregate: _ChunkAggregate) -> None:
        if not self.frame_count:
            self.first_us = self.last_us = aggregate.first_us
        self.last_us = max(self.last_us, aggregate.last_us)
        self.frame_count += (aggregate.frames % (1 << CHUNK_SIZE)).bit_count()
        for end in aggregate.ends():
            heapq.heappush(self.ends, end)
            if len(self.ends) > _MAX_REORDERED_ROUND_ENDS:
                self.score(*heapq.heappop(self.ends)[1:])

    def _close_before(self, next_us: float, timeout_us: int) -> Iterator[tuple]:
        """Close the session if the earliest possible next frame, at ``next_us``, falls outside the session gap."""
        if self.frame_count and next_us > self.last_us + timeout_us:
            for _, *points in sorted(self.ends):
                self.score(*points)
            yield self.first_us, self.last_us, self.frame_count, self.score_1p, self.score_2p, self.finished
            self.start_over()

    def due(self, timeout_us: int) -> int | None:
        next_aggregate = _ChunkAggregate(*self.pending[0]) if self.pending else None
        if self.frame_count and not (
            next_aggregate and next_aggregate.first_us <= self.last_us + timeout_us
        ):
            return self.last_us + timeout_us
        return next_aggregate and (next_aggregate.period + 1) * timeout_us - 1


class MatchSessionizer(ScoringJob):
    """Appends one result per session, then evicts its state. A session ends after more than ``gap`` of inactivity.

    Each session of a match is scored from zero in ``seq`` order. It is FINISHED if it reaches the target score and
    ABANDONED otherwise. Frames are pre-aggregated into bitmasks before the shuffle, and the bitmasks are retained
    only for the watermark delay, so state stays bounded even for very long matches.
    """

    TRACKER = _SessionState
    SCHEMA = (
        "match_id bigint, first_ts timestamp, last_ts timestamp, frame_count bigint, score_1p int, score_2p int, "
        "closed_as string, winner string"
    )
    GAP = timedelta(seconds=60)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: DataFrame,
        delay: timedelta = DELAY,
        gap: timedelta = GAP,
    ):
        super().__init__(spark, path, settings, delay, gap)

    def _reduce(self, frames: DataFrame) -> DataFrame:
        micros = F.col("micros")
        gap = F.lit(self._silence_us)
        period = F.call_function("div", micros - F.pmod(micros, gap), gap)
        points = [seq_bit() * points_for_side(side, "status") for side in rules.SIDES]
        per_frame_df = frames.select(
            "match_id", period, chunk_id(), micros, micros, seq_bit(), *points
        ).toDF(*_ChunkAggregate._fields)
        merged_df = per_frame_df.mapInArrow(_merge_record_batches, per_frame_df.schema)
        return merged_df.select(
            "match_id",
            F.col("last_us").alias("micros"),
            F.array(*_ChunkAggregate._fields).alias("values"),
        )

    def _present(self, sessions: DataFrame) -> DataFrame:
        return sessions.select(
            "match_id",
            F.timestamp_micros("first_us").alias("first_ts"),
            F.timestamp_micros("last_us").alias("last_ts"),
            *("frame_count", "score_1p", "score_2p"),
            F.when(F.col("finished"), "FINISHED")
            .otherwise("ABANDONED")
            .alias("closed_as"),
            F.when(
                F.col("finished"), F.coalesce(leading_side(), F.lit(rules.NO_WINNER))
            ).alias("winner"),
        )
