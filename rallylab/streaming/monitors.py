"""Streaming jobs that monitor the frame rate, rule violations and stalls of running matches."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rallylab import rules
from rallylab.functions import motion
from rallylab.functions.chunks import (
    chunk_id,
    chunk_start_seq,
    count_set_bits,
    seq_mask,
)
from rallylab.functions.clock import MICROS_PER_SECOND, frame_rate, is_slow
from rallylab.functions.court import expected_status, is_hard, is_live, vertical_speed
from rallylab.operators.motion import PADDLE_COLUMNS
from rallylab.operators.releases import CURRENT_RULE_BOOK, RuleBook
from rallylab.operators.sequences import block_index, with_running_aggregates
from rallylab.operators.settings import with_settings_skew_safe
from rallylab.schemas import FRAME_KEY
from rallylab.sources.tables import (
    AppendTable,
    KeyedTable,
    MatchRanges,
    get_scan_lower_bounds,
)
from rallylab.streaming.history import as_halves, first_arrivals, new_pairs
from rallylab.streaming.job import StreamingJob
from rallylab.workspace import cached


class FrameRateMonitor(StreamingJob):
    """Tracks the frame rate of every match per tumbling window.

    Frames are counted in bitmasks of their ``seq``, which deduplicates them. The masks are stored in a table, and each
    batch reads only the windows it affects, so late frames are never dropped and the query is stateless. A
    ``watermark`` such as ``"7 days"`` finalizes older windows and keeps state for the open ones only.
    """

    KEY = ["match_id", "window_start"]
    SCHEMA = "match_id bigint, window_start timestamp, frame_count bigint, frame_rate double, slow boolean"
    _PARTS = "match_id bigint, window_start timestamp, seq bigint, mask bigint, first_us bigint, last_us bigint"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: DataFrame,
        window: str = "10 seconds",
        watermark: str | None = None,
    ):
        super().__init__(spark, path)
        self._settings = settings
        self._window = window
        self._watermark = watermark
        self._parts = KeyedTable(
            spark, f"{path}/window_parts", self._PARTS, [*self.KEY, "seq"]
        )
        self._windows = KeyedTable(spark, f"{path}/windows", self.SCHEMA, self.KEY)

    def writer(self, frames_df: DataFrame) -> DataStreamWriter:
        timestamped_df = frames_df.where(F.col("ts").isNotNull()).select(
            *FRAME_KEY, "ts"
        )
        if not self._watermark:
            return self._checkpointed(timestamped_df).foreachBatch(self._take_frames)
        partials_df = self._find_parts(
            timestamped_df.withWatermark("ts", self._watermark)
        )
        return self._for_stateful_batches(partials_df, self._take_parts).outputMode(
            "update"
        )

    def _find_parts(self, frames_df: DataFrame) -> DataFrame:
        """Compute one partial aggregate per match, window and chunk."""
        partials_df = frames_df.groupBy(
            "match_id", F.window("ts", self._window), chunk_id()
        ).agg(
            seq_mask().alias("mask"),
            F.min(F.unix_micros("ts")).alias("first_us"),
            F.max(F.unix_micros("ts")).alias("last_us"),
        )
        return partials_df.withColumns(
            {"window_start": F.col("window.start"), "seq": chunk_start_seq()}
        ).drop("window", "chunk")

    def _take_frames(self, frames_df: DataFrame, batch_id: int) -> None:
        with cached(self._find_parts(frames_df)) as incoming_df:
            self._take_parts(incoming_df, batch_id)

    def _take_parts(self, incoming_df: DataFrame, batch_id: int) -> None:
        min_exprs = F.min(F.unix_micros("window_start")).alias("start"), F.min(
            "seq"
        ).alias("seq")
        lower_bounds = get_scan_lower_bounds(
            incoming_df.groupBy("match_id").agg(*min_exprs), rows_behind="seq"
        )
        timestamp_bounds = {
            match_id: F.timestamp_micros(F.lit(micros))
            for match_id, micros in lower_bounds.items()
        }
        scan_ranges = MatchRanges.of(incoming_df).onwards(
            "window_start", timestamp_bounds
        )
        combined_df = incoming_df.unionByName(
            self._parts.read(incoming_df.select(*self.KEY), batch_id, scan_ranges)
        )
        merged_df = combined_df.groupBy(*self.KEY, "seq").agg(
            F.bit_or("mask").alias("mask"),
            F.min("first_us").alias("first_us"),
            F.max("last_us").alias("last_us"),
        )
        with cached(merged_df) as partials_df:
            self._parts.upsert(partials_df, batch_id)
            self._windows.upsert(self._rates(partials_df), batch_id)

    def _rates(self, partials_df: DataFrame) -> DataFrame:
        count = count_set_bits("mask")
        rate = frame_rate(count, F.max("last_us") - F.min("first_us"))
        return (
            with_settings_skew_safe(partials_df, self._settings, "fps", log=partials_df)
            .groupBy(*self.KEY)
            .agg(
                count.alias("frame_count"),
                rate.alias("frame_rate"),
                is_slow(rate, F.max("fps")).alias("slow"),
            )
        )

    def read(self) -> DataFrame:
        return self._windows.read()


class RuleViolationMonitor(StreamingJob):
    """Appends an alert for each incorrect status and illegal movement as soon as the relevant frames arrive.

    With a ``book``, each match is validated against the release in effect when it started.
    """

    SCHEMA = "match_id bigint, seq bigint, rule_name string, frame int"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: DataFrame,
        book: RuleBook | None = None,
    ):
        super().__init__(spark, path)
        self._settings = settings
        self._book = book or CURRENT_RULE_BOOK
        self._game = self._book.rules()
        self._alerts = AppendTable(spark, f"{path}/alerts", self.SCHEMA)

    def writer(self, frames_df: DataFrame) -> DataStreamWriter:
        required_cols = (
            "frame",
            "status",
            "ball_y",
            "ball_vx",
            "ball_vy",
            "ball_served",
            *PADDLE_COLUMNS,
            "blocker_x",
        )
        return self._checkpointed(
            frames_df.select(*FRAME_KEY, *required_cols)
        ).foreachBatch(self._update)

    @staticmethod
    def _with_predecessors(frames_df: DataFrame) -> DataFrame:
        current_df = frames_df.select(
            *FRAME_KEY,
            "frame",
            vertical_speed().alias("speed"),
            *PADDLE_COLUMNS,
            "blocker_x",
        )
        previous_df = frames_df.where(is_live()).select(
            "match_id",
            F.try_add("seq", F.lit(1)).alias("seq"),
            vertical_speed().alias("prev_speed"),
            *[
                F.col(name).alias(f"prev_{name}")
                for name in ("frame", "ball_served", *PADDLE_COLUMNS, "blocker_x")
            ],
        )
        return as_halves(
            current_df, previous_df.where(F.col("seq").isNotNull())
        ).select("*", chunk_id())

    def _suspects(
        self,
        df: DataFrame,
        violations_fn: Callable[[rules.Rules], Iterable[Column]],
        *setting_cols: str,
    ) -> DataFrame:
        """Prefilter to rows that violate any release, then look up their match's release and ``setting_cols``."""
        rule_sets = dict.fromkeys(release.rules for release in self._book.releases)
        candidates_df = df.where(
            F.array_contains(
                F.array(
                    *[
                        cond
                        for rule_set in rule_sets
                        for cond in violations_fn(rule_set)
                    ]
                ),
                True,
            )
        )
        settings, *lookup_cols = self._book.dated(self._settings, *setting_cols)
        return (
            with_settings_skew_safe(
                candidates_df, settings, *lookup_cols, log=candidates_df
            )
            if lookup_cols
            else candidates_df
        )

    @staticmethod
    def _broken(rule_set: rules.Rules) -> dict[str, Column]:
        is_legal_step = [
            F.abs(motion.paddle_step(side)).isin(0, rule_set.paddle_speed)
            for side in rules.SIDES
        ]
        return {
            "ball_speed": F.col("prev_ball_served")
            & ~motion.frame_delta("speed").isin(0, 1),
            "paddle_step": ~(is_legal_step[0] & is_legal_step[1]),
            "blocker_step": (F.col("frame") >= 3)
            & (F.abs(motion.frame_delta("blocker_x")) != rule_set.blocker_speed),
        }

    def _movements(self, pairs_df: DataFrame) -> DataFrame:
        consecutive_df = pairs_df.where(motion.frame_delta("frame") == 1)
        candidates_df = self._suspects(
            consecutive_df,
            lambda rule_set: self._broken(rule_set).values(),
            "difficulty",
        )
        violations = self._broken(self._game)
        violations["blocker_step"] &= is_hard()
        violated_rules = F.array_compact(
            F.array(
                *[F.when(condition, name) for name, condition in violations.items()]
            )
        )
        return candidates_df.select(
            *FRAME_KEY, F.explode(violated_rules).alias("rule_name"), "frame"
        )

    def _update(self, frames_df: DataFrame, batch_id: int) -> None:
        candidates_df = self._suspects(
            frames_df, lambda rule_set: [F.col("status") != expected_status(rule_set)]
        )
        with (
            cached(
                candidates_df.where(
                    F.col("status") != expected_status(self._game)
                ).select(*FRAME_KEY, "frame")
            ) as invalid_df,
            first_arrivals(
                invalid_df, batch_id, f"{self.path}/statuses", ["match_id"]
            ) as new_invalid_df,
            new_pairs(
                self._with_predecessors(frames_df),
                batch_id,
                f"{self.path}/steps",
                ["match_id"],
            ) as pairs_df,
        ):
            alerts_df = self._movements(pairs_df).unionByName(
                new_invalid_df.withColumn("rule_name", F.lit("status"))
            )
            self._alerts.append(alerts_df, batch_id)

    def read(self) -> DataFrame:
        return self._alerts.read()


class StallMonitor(StreamingJob):
    """Tracks stalls: gaps of more than one second after a live frame, including gaps that are still open.

    Each batch is sessionized into *bursts*, runs of frames without such a gap, and only the bursts are stored. Stalls
    are the gaps between a match's bursts, so late frames can shorten or remove them. Each burst stores the preceding
    frame in ``before``, and a sentinel burst terminates each match, so a batch only relinks from its earliest burst on.
    """

    _FRAME = "struct<micros: bigint, seq: bigint, frame: int, live: boolean>"
    _BURSTS = f"match_id bigint, began bigint, last {_FRAME}, before {_FRAME}"
    _NEVER = (1 << 63) - 1

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._bursts = KeyedTable(
            spark, f"{path}/bursts", self._BURSTS, ["match_id", "began"]
        )

    def writer(self, frames_df: DataFrame) -> DataStreamWriter:
        timestamped_df = frames_df.where(F.col("ts").isNotNull())
        events_df = timestamped_df.select(
            "match_id",
            F.unix_micros("ts").alias("micros"),
            "seq",
            "frame",
            is_live().alias("live"),
        )
        return self._checkpointed(events_df).foreachBatch(self._update)

    def _update(self, frames_df: DataFrame, batch_id: int) -> None:
        with (
            cached(self._find_bursts(frames_df)) as incoming_df,
            cached(
                incoming_df.groupBy("match_id").agg(F.min("began").alias("start"))
            ) as starts_df,
            cached(self._bursts.read_from(starts_df, before=batch_id)) as superseded_df,
        ):
            sentinels_df = starts_df.select("match_id", F.lit(self._NEVER), F.lit(None))
            self._bursts.upsert(
                self._link(incoming_df.union(sentinels_df), superseded_df), batch_id
            )

    @staticmethod
    def _find_bursts(frames_df: DataFrame) -> DataFrame:
        """Sessionize frames. No stall fits within a second, so only each second's first and last frame are shuffled."""
        per_second_df = frames_df.groupBy(
            "match_id", F.floor(F.col("micros") / MICROS_PER_SECOND).alias("second")
        ).agg(
            F.min("micros").alias("began"),
            F.max(F.struct("micros", "seq", "frame", "live")).alias("last"),
        )
        endpoints = F.array(
            F.timestamp_micros("began"), F.timestamp_micros("last.micros")
        )
        return (
            per_second_df.withColumn("instant", F.explode(endpoints))
            .groupBy(
                "match_id",
                block_index(frames_df, "second"),
                F.session_window("instant", "1 second"),
            )
            .agg(F.min("began").alias("began"), F.max("last").alias("last"))
            .select("match_id", "began", "last")
        )

    def _link(self, incoming_df: DataFrame, superseded_df: DataFrame) -> DataFrame:
        """Link each burst to its preceding frame. One seed row per match carries the last frame of all earlier bursts."""
        seed_df = superseded_df.groupBy("match_id").agg(
            F.lit(-self._NEVER), F.min_by("before", "began")
        )
        bursts_df = incoming_df.union(seed_df).union(
            superseded_df.select(*incoming_df.columns)
        )
        return with_running_aggregates(
            bursts_df.groupBy("match_id", "began").agg(F.max("last").alias("last")),
            ["match_id"],
            "began",
            maxima={"before": F.col("last")},
            inclusive=False,
            block=block_index(bursts_df, F.floor(F.col("began") / MICROS_PER_SECOND)),
        ).where(F.col("began") > -self._NEVER)

    def read(self) -> DataFrame:
        stall_start = F.col("before.micros")
        stall_end = F.nullif("began", F.lit(self._NEVER))
        stalls_df = self._bursts.read().where(
            F.col("before.live") & (F.col("began") > stall_start + MICROS_PER_SECOND)
        )
        return stalls_df.select(
            "match_id",
            "before.seq",
            "before.frame",
            F.timestamp_micros(stall_start).alias("silent_since"),
            F.timestamp_micros(stall_end).alias("resumed_at"),
            (stall_end - stall_start).alias("silence_us"),
        )
