"""Streaming jobs that maintain the scores of running matches and agent standings across all matches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rallylab import rules
from rallylab.operators import standings
from rallylab.operators.relational import skew_safe_semi_join
from rallylab.operators.scoring import score_rounds_incrementally, truncate_at_match_end
from rallylab.operators.settings import AGENT_COLUMNS
from rallylab.schemas import FRAME_KEY
from rallylab.sources import results
from rallylab.sources.tables import KeyedTable
from rallylab.streaming.job import StreamingJob
from rallylab.workspace import cached


class Scoreboard(StreamingJob):
    """Maintains the score after every round of every match.

    Only round-end events and their scores are stored, followed by one total row per match. Each batch rescores a match
    from its earliest incoming round end. A late event therefore corrects the subsequent rows and may end the match
    earlier, while the preceding rows are neither shuffled nor rewritten.
    """

    _ROUNDS = (
        "match_id bigint, seq bigint, outcome string, score_1p bigint, score_2p bigint, "
        "opener struct<seq: bigint, outcome: string>, match_end boolean"
    )
    _TOTAL = "TOTAL"
    _LAST_SEQ = (1 << 63) - 1

    def __init__(self, spark: SparkSession, path: str, settings: DataFrame):
        super().__init__(spark, path)
        self._settings = settings
        self._rounds = KeyedTable(
            spark, f"{path}/scoreboard", self._ROUNDS, ["match_id", "outcome", "seq"]
        )

    def writer(self, frames_df: DataFrame) -> DataStreamWriter:
        round_ends_df = frames_df.where(F.col("status").isin(*rules.OUTCOMES)).select(
            *FRAME_KEY, F.col("status").alias("outcome")
        )
        return self._checkpointed(round_ends_df).foreachBatch(self._update)

    def _update(self, round_ends_df: DataFrame, batch_id: int) -> None:
        with (
            cached(round_ends_df) as incoming_df,
            cached(
                incoming_df.groupBy("match_id").agg(F.min("seq").alias("start"))
            ) as starts_df,
            cached(self._rounds.read_from(starts_df, before=batch_id)) as superseded_df,
        ):
            totals_df = starts_df.select(
                "match_id", F.lit(self._LAST_SEQ), F.lit(self._TOTAL)
            )
            affected_df = (
                incoming_df.union(totals_df)
                .union(superseded_df.select(*incoming_df.columns))
                .distinct()
            )
            self._rounds.upsert(
                score_rounds_incrementally(affected_df, superseded_df, self._settings),
                batch_id,
            )

    def read(self) -> DataFrame:
        return truncate_at_match_end(
            self._rounds.read().where(F.col("outcome") != self._TOTAL)
        )


class Standings(StreamingJob):
    """Maintains each agent's record per difficulty. Each batch adds its results and retracts those they supersede."""

    KEY = ["agent", "difficulty"]
    SCHEMA = (
        "agent string, difficulty string, played bigint, wins bigint, draws bigint, losses bigint, "
        "points_for bigint, points_against bigint, win_rate double, last_played timestamp"
    )

    def __init__(self, spark: SparkSession, path: str, settings: DataFrame):
        super().__init__(spark, path)
        self.store = results.ResultStore(spark, path)
        self._settings = settings
        self._standings = KeyedTable(spark, f"{path}/standings", self.SCHEMA, self.KEY)

    def writer(self, documents_df: DataFrame) -> DataStreamWriter:
        return self._checkpointed(documents_df).foreachBatch(self._update)

    def _signed_results(self, documents_df: DataFrame, batch_id: int) -> DataFrame:
        """Return a changelog: newly current results with ``sign`` 1, and the results they replace with ``sign`` -1."""
        incoming_df = results.current_scores(documents_df)
        existing_df = results.final_scores(
            self.store.documents.read(incoming_df.select("match_id"), before=batch_id)
        )

        def to_signed_struct(scores_df: DataFrame, sign: int, name: str) -> DataFrame:
            return scores_df.select(
                "match_id", F.struct("*", F.lit(sign).alias("sign")).alias(name)
            )

        return (
            to_signed_struct(incoming_df, 1, "new")
            .join(to_signed_struct(existing_df, -1, "old"), "match_id", "left")
            .where(F.col("old").isNull() | (F.col("new.doc_id") > F.col("old.doc_id")))
            .select(F.inline(F.array_compact(F.array("new", "old"))))
        )

    def _update(self, documents_df: DataFrame, batch_id: int) -> None:
        self.store.load(documents_df, batch_id)
        metrics = standings.record_count_columns()
        sign, ended_at = F.col("sign"), F.col("ended_at")
        deltas_df = (
            standings.build_appearances(
                self._signed_results(documents_df, batch_id), self._settings
            )
            .groupBy(*self.KEY)
            .agg(
                *[
                    F.sum(sign * value).alias(f"more_{name}")
                    for name, value in metrics.items()
                ],
                F.max(F.when(sign > 0, ended_at)).alias("last_added"),
                F.max(F.when(sign < 0, ended_at)).alias("last_removed"),
            )
        )
        latest = F.greatest("last_played", "last_added")
        is_stale = latest.eqNullSafe(F.col("last_removed")) & ~latest.eqNullSafe(
            F.col("last_added")
        )
        updated_df = (
            deltas_df.join(self._standings.read(before=batch_id), self.KEY, "left")
            .withColumns(
                {
                    name: F.coalesce(name, F.lit(0)) + F.col(f"more_{name}")
                    for name in metrics
                }
            )
            .withColumns(
                {
                    "win_rate": F.try_divide("wins", "played"),
                    "last_played": latest,
                    "stale": is_stale,
                }
            )
            .select(*self.KEY, *metrics, "win_rate", "last_played", "stale")
        )
        with cached(updated_df):
            self._standings.upsert(
                self._refresh_stale(updated_df).drop("stale"), batch_id
            )

    def _refresh_stale(self, updated_df: DataFrame) -> DataFrame:
        """Recompute ``last_played`` where a correction removed the latest match, since a max cannot be retracted."""
        if updated_df.where("stale").isEmpty():
            return updated_df
        match_agents_df = self._settings.select(
            "match_id", F.explode(F.array(*AGENT_COLUMNS)).alias("agent")
        )
        match_ids_df = skew_safe_semi_join(
            match_agents_df,
            updated_df.where("stale").select("agent"),
            spread_by="match_id",
        ).select("match_id")
        appearances_df = standings.build_appearances(
            results.final_scores(self.store.documents.read(match_ids_df)),
            self._settings,
        )
        recomputed_df = appearances_df.groupBy(*self.KEY).agg(
            F.max("ended_at").alias("found")
        )
        last_played = F.when(F.col("stale"), F.col("found")).otherwise(
            F.col("last_played")
        )
        return (
            updated_df.join(recomputed_df, self.KEY, "left")
            .withColumn("last_played", last_played)
            .drop("found")
        )

    def read(self) -> DataFrame:
        return self._standings.read()
