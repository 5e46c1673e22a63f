"""Result documents: one nested record per match, with an entry for each player."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallylab import rules
from rallylab.functions.results import player_rank, player_status
from rallylab.functions.sides import explode_sides, opponent_column, side_column
from rallylab.functions.text import first_failed_check
from rallylab.operators.relational import get_latest_records
from rallylab.schemas import ATTACHMENT_TYPE, TABLE_SCHEMAS
from rallylab.sources.tables import KeyedTable, VersionedFolder

_PUBLISHED_SCHEMA = (
    f"match_id bigint, frame_used int, status string, attachment {ATTACHMENT_TYPE}"
)


def _with_rejection_reason(documents: DataFrame) -> DataFrame:
    checks = {
        "not finished": F.col("status") == rules.FINISHED,
        "not two entries": F.array_size("attachment") == 2,
        "not one entry per side": F.sort_array("attachment.player_num")
        == F.array(*map(F.lit, rules.SIDES)),
        "bad score": F.forall("attachment.score", lambda score: score >= 0),
    }
    return documents.withColumn("reason", first_failed_check(checks))


def accepted(documents: DataFrame) -> DataFrame:
    return (
        _with_rejection_reason(documents).where(F.col("reason").isNull()).drop("reason")
    )


def rejected(documents: DataFrame) -> DataFrame:
    return _with_rejection_reason(documents).where(F.col("reason").isNotNull())


def _with_player_entries(documents: DataFrame) -> DataFrame:
    index_by_side = {
        side: (F.array_position("attachment.player_num", side) - 1).cast("int")
        for side in rules.SIDES
    }
    return documents.withColumns(
        {
            f"entry_{side.lower()}": F.get("attachment", index)
            for side, index in index_by_side.items()
        }
    )


def final_scores(valid_documents: DataFrame) -> DataFrame:
    """Select ``match_id``, ``doc_id``, ``ended_at``, ``frame_used`` and both scores from valid documents."""
    scores = F.col("entry_1p.score").alias("score_1p"), F.col("entry_2p.score").alias(
        "score_2p"
    )
    return _with_player_entries(valid_documents).select(
        "match_id", "doc_id", "ended_at", "frame_used", *scores
    )


def current_scores(documents: DataFrame) -> DataFrame:
    """Return the :func:`final_scores` of each match's latest valid document."""
    return get_latest_records(final_scores(accepted(documents)), ["match_id"], "doc_id")


def explode_player_results(valid_documents: DataFrame) -> DataFrame:
    """Explode each valid document into one row per player, flagging whether its rank and status match the scores."""
    entry = F.col("entry")
    score = entry["score"]
    opponent_score = opponent_column("entry_{}.score")
    is_consistent = (entry["rank"] == player_rank(score, opponent_score)) & (
        entry["status"] == player_status(score, opponent_score)
    )
    return (
        _with_player_entries(valid_documents)
        .withColumn("side", explode_sides())
        .withColumn("entry", side_column("entry_{}"))
        .select(
            *("match_id", "side", "doc_id", "ended_at", "frame_used"),
            score.alias("score"),
            opponent_score.alias("opponent_score"),
            entry["rank"].alias("player_rank"),
            entry["status"].alias("player_status"),
            is_consistent.eqNullSafe(True).alias("consistent"),
            F.get(entry["ball_speed"], 0).alias("ball_vx"),
            F.get(entry["ball_speed"], 1).alias("ball_vy"),
        )
    )


class ResultStore:
    """Stores the latest valid document for each match, with a ``quarantine`` table for invalid documents.

    A match is stored as one row, so a correction always replaces both players' results together.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = TABLE_SCHEMAS["result_docs"]
        self.documents = KeyedTable(
            spark, f"{path}/results", schema, ["match_id"], newest=["doc_id"]
        )
        self.quarantine = KeyedTable(
            spark, f"{path}/quarantine", f"{schema}, reason string", ["doc_id"]
        )

    def load(self, documents: DataFrame, batch_id: int | None = None) -> None:
        self.quarantine.upsert(rejected(documents).distinct(), batch_id)
        self.documents.upsert(
            get_latest_records(accepted(documents), ["match_id"], "doc_id"), batch_id
        )


def write_documents(results: DataFrame, path: str) -> str:
    """Overwrite ``path`` with one JSON document per match result and return the new version's directory."""
    scores = F.col("score_1p"), F.col("score_2p")
    entries = [
        F.struct(
            F.lit(side).alias("player_num"),
            player_rank(score, opponent_score).alias("rank"),
            score.alias("score"),
            player_status(score, opponent_score).alias("status"),
            F.array("ball_vx", "ball_vy").alias("ball_speed"),
        )
        for side, score, opponent_score in zip(rules.SIDES, scores, reversed(scores))
    ]
    documents = results.select(
        "match_id",
        "frame_used",
        F.lit(rules.FINISHED).alias("status"),
        F.array(*entries).alias("attachment"),
    )
    return VersionedFolder(results.sparkSession, path).commit(documents.write.json)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON documents and flatten each valid one into a match result row."""
    return _with_player_entries(
        accepted(spark.read.schema(_PUBLISHED_SCHEMA).json(path))
    ).select(
        "match_id",
        F.col("entry_1p.score").alias("score_1p"),
        F.col("entry_2p.score").alias("score_2p"),
        "frame_used",
        F.get("entry_1p.ball_speed", 0).alias("ball_vx"),
        F.get("entry_1p.ball_speed", 1).alias("ball_vy"),
    )
