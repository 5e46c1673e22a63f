"""Jobs that ingest and export logs."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallylab.operators import certification, reconcile, rounds
from rallylab.operators.relational import (
    diff_by_key,
    skew_safe_semi_join,
    get_latest_records,
    split_into_periods,
)
from rallylab.schemas import FRAME_COLUMNS, FRAME_KEY
from rallylab.sources import json_lines, replays, results, scenes
from rallylab.sources.catalog import read_table, read_tables
from rallylab.sources.tables import KeyedTable, MatchRanges, VersionedFolder, publish
from rallylab.workspace import materialize, run_folder

logger = logging.getLogger(__name__)


def ingest_scene_logs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    jsonl_dir: str | None = None,
) -> DataFrame:
    """Load raw observation lines into a flat frames table, and quarantine invalid lines.

    Reads the files in ``jsonl_dir`` if given, otherwise the ``scene_lines`` table.
    """
    store = scenes.SceneStore(spark, run_folder(spark, out_dir))
    if jsonl_dir:
        store.load_files(jsonl_dir)
    else:
        store.load(read_table(spark, data_dir, "scene_lines"))
    return store.read()


def merge_scene_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Upsert new, late and corrected observations into the stored frames, one batch at a time.

    Each row is marked as inserted, updated or unchanged. An interrupted run is safe to retry.
    """
    frames, lines = read_tables(spark, data_dir, "frames", "scene_lines")
    store = scenes.MergedSceneStore(spark, run_folder(spark, out_dir), frames)
    for batch in split_into_periods(lines, "received_at", deliveries):
        store.load(batch)
    return store.read()


def refresh_round_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the rounds table from incoming lines, and return each round's change type.

    Only matches that received valid lines are recomputed, and all of them are replaced in a single commit.
    Changes are relative to the table's initial version, which is built from ``frames`` alone.
    """
    frames, lines = read_tables(spark, data_dir, "frames", "scene_lines")
    initial_rounds = rounds.summarize(frames)
    table = KeyedTable(
        spark,
        f"{run_folder(spark, out_dir)}/rounds",
        initial_rounds.schema.toDDL(),
        rounds.ROUND_KEY,
    )
    table.create(initial_rounds)

    parsed = scenes.parse_lines(lines)
    incoming_frames = materialize(
        scenes.get_latest_frames(parsed).select(*FRAME_COLUMNS)
    )
    affected_matches = materialize(incoming_frames.select("match_id").distinct())
    candidate_frames = frames.where(
        MatchRanges.of(affected_matches).hold_match()
    ).distinct()
    retained_frames = skew_safe_semi_join(
        candidate_frames, affected_matches, spread_by="seq"
    ).join(incoming_frames, FRAME_KEY, "anti")
    table.replace(
        affected_matches,
        rounds.summarize(materialize(retained_frames.unionByName(incoming_frames))),
    )

    return diff_by_key(table.read(before=1), table.read(), rounds.ROUND_KEY).select(
        *rounds.ROUND_KEY,
        "change",
        "first_seq",
        "last_seq",
        "logged_frames",
        "round_length",
        "serve_frame",
        "outcome",
    )


def _load_and_quarantine(
    spark: SparkSession, data_dir: str, name: str, jsonl_dir: str | None, folder: str
) -> DataFrame:
    """Read records from a table or JSON Lines files, quarantining malformed lines in a table under ``folder``."""
    records, malformed_lines = json_lines.read_records(spark, data_dir, name, jsonl_dir)
    if not jsonl_dir:
        return records
    json_lines.quarantine(spark, folder).upsert(malformed_lines)
    return materialize(records)


def ingest_replays(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    jsonl_dir: str | None = None,
) -> DataFrame:
    """Reconstruct court positions, scores, velocity and status from replay screens, and count unreadable screens.

    Reads the files in ``jsonl_dir`` if given, otherwise the ``replays`` table.
    """
    folder = run_folder(spark, out_dir)
    screens = _load_and_quarantine(spark, data_dir, "replays", jsonl_dir, folder)
    settings = read_table(spark, data_dir, "match_settings")
    positions = publish(
        replays.recover_frames(screens, settings), f"{folder}/positions"
    )
    report = publish(replays.count_unreadable(positions), f"{folder}/unreadable")
    logger.info("Replay screens read: %s", report.first().asDict())
    return positions


def ingest_result_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    jsonl_dir: str | None = None,
) -> DataFrame:
    """Store each match's latest valid result document, quarantine invalid ones, and return one row per player.

    Reads the files in ``jsonl_dir`` if given, otherwise the ``result_docs`` table.
    """
    folder = run_folder(spark, out_dir)
    store = results.ResultStore(spark, folder)
    store.load(
        _load_and_quarantine(spark, data_dir, "result_docs", jsonl_dir, folder).drop(
            "file_name"
        )
    )
    return results.explode_player_results(store.documents.read())


def certify_hosted_results(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    replays_dir: str | None = None,
    results_dir: str | None = None,
) -> DataFrame:
    """Certify hosted match results, holding back any that conflict with the rules, their settings or their replay.

    Reads the JSON Lines files in ``replays_dir`` and ``results_dir`` if given, otherwise the corresponding tables.
    The ``certified``, ``held_back`` and ``invalid_documents`` tables under ``verdicts`` are replaced in one commit.
    """
    folder = run_folder(spark, out_dir)
    screens = _load_and_quarantine(spark, data_dir, "replays", replays_dir, folder)
    documents = _load_and_quarantine(
        spark, data_dir, "result_docs", results_dir, folder
    )
    latest_documents = materialize(
        get_latest_records(results.accepted(documents), ["match_id"], "doc_id")
    )
    reconciled = reconcile.reconcile_with_results(
        replays.last_screens(screens), results.final_scores(latest_documents)
    )
    settings = read_table(spark, data_dir, "match_settings")
    verdicts = materialize(
        certification.certify_matches(
            results.explode_player_results(latest_documents),
            documents,
            reconciled,
            settings,
        )
    )

    def write_tables(version_dir: str) -> None:
        is_certified = F.col("verdict") == certification.CERTIFIED
        verdicts.where(is_certified).write.parquet(f"{version_dir}/certified")
        verdicts.where(~is_certified).write.parquet(f"{version_dir}/held_back")
        results.rejected(documents).write.parquet(f"{version_dir}/invalid_documents")

    version_dir = VersionedFolder(spark, f"{folder}/verdicts").commit(write_tables)
    return spark.read.schema(verdicts.schema).parquet(
        f"{version_dir}/certified", f"{version_dir}/held_back"
    )


def export_replay_frames(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export logged frames as JSON replay screens for playback, and return the screens read back from the output."""
    screens = replays.render_screens(
        *read_tables(spark, data_dir, "frames", "match_settings")
    )
    output_path = replays.write_screens(
        screens, f"{run_folder(spark, out_dir)}/screens"
    )
    return replays.flatten_screens(replays.read_screens(spark, output_path))
