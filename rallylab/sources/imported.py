"""A data directory populated from recordings, so that every job can run on records that arrived without keys.

Matches are identified by gameplay fingerprints. Both players' recordings therefore resolve to the same match, and
files can be re-imported, renamed or extended without creating duplicate matches.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rallylab import rules
from rallylab.operators import inferred_settings
from rallylab.operators.recorded_matches import (
    GAMEPLAY_COLUMNS,
    MIN_SHARED_FINGERPRINTS,
    align_frames,
    summarize_recorded_matches,
)
from rallylab.operators.relational import join_lookup, skew_safe_semi_join
from rallylab.schemas import FRAME_COLUMNS, FRAME_KEY, FRAME_SCHEMA, TABLE_SCHEMAS
from rallylab.sources import files, plain_csv, scenes
from rallylab.sources.catalog import table_path
from rallylab.workspace import materialize

# The ``side`` value for observation-only recordings, which contain no actions.
OBSERVER = "OBSERVER"

# The game's default values for columns that a recorder may omit.
_COLUMN_DEFAULTS = {
    "platform_1p_y": rules.PADDLE_Y["1P"],
    "platform_2p_y": rules.PADDLE_Y["2P"],
    "blocker_x": 0,
    "blocker_y": 0,
}
_SCHEMAS = TABLE_SCHEMAS | {
    "imports": "match_id bigint, side string, mark bigint",
    "unplaced": f"{FRAME_SCHEMA}, side string, action string",
}
_REPORT_SCHEMA = (
    "side string, match_no bigint, match_id bigint, records bigint, score_1p int, score_2p int, finished boolean, "
    "import_state string"
)


def parse_recordings(
    spark: SparkSession, csv_paths: Mapping[str, str], jsonl_dir: str | None
) -> DataFrame:
    """Parse per-side CSV files and JSON observations into the :func:`~rallylab.sources.plain_csv.parse_files` schema."""
    required_columns = [
        *[name for name in GAMEPLAY_COLUMNS if name not in _COLUMN_DEFAULTS],
        "action",
    ]
    parsed_sources = (
        [plain_csv.parse_files(spark, csv_paths, required_columns)] if csv_paths else []
    )
    if jsonl_dir:
        lines = files.read_lines(spark, jsonl_dir).where(F.trim("line") != "")
        source_columns = {
            "side": F.lit(OBSERVER),
            "split_start": F.lit(0),
            "place": F.col("line_id"),
        }
        parsed = scenes.parse_lines(lines, keyed=False).withColumns(source_columns)
        parsed_sources.append(
            parsed.withColumn("action", F.lit(None).cast("string")).drop(
                "line_id", "origin"
            )
        )
    return reduce(DataFrame.unionByName, parsed_sources)


class ImportedLogs:
    """The ``frames``, ``actions`` and ``match_settings`` tables under ``path``, with match fingerprints in ``imports``.

    The first recording of a match supplies its frames. Later recordings supply actions for records that match a
    stored frame; unmatched records go to ``unplaced``. Tables are append-only, and fingerprints are written last. An
    interrupted import can be rerun: this may duplicate rows, which every job tolerates, but never duplicates
    settings. Concurrent imports are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self.path = spark, path
        for table_name in (
            "frames",
            "actions",
            "key_presses",
            "match_settings",
            "imports",
            "unplaced",
        ):
            files.make_folder(spark, table_path(path, table_name))

    def read(self, table_name: str) -> DataFrame:
        return self._spark.read.schema(_SCHEMAS[table_name]).parquet(
            table_path(self.path, table_name)
        )

    def _append(self, table_name: str, df: DataFrame) -> None:
        df.to(StructType.fromDDL(_SCHEMAS[table_name])).write.mode("append").parquet(
            table_path(self.path, table_name)
        )

    def _plan(self, records: DataFrame, side: str, still_recording: bool) -> DataFrame:
        """Assign a ``match_id`` and an ``import_state`` to each match in a recording."""
        matches = materialize(summarize_recorded_matches(records))
        existing_matches = (
            matches.select("match_no", F.explode("marks").alias("mark"))
            .join(self.read("imports"), "mark")
            .groupBy("match_no", "match_id", "side")
            .agg(F.count_distinct("mark").alias("shared"))
            .where(F.col("shared") >= MIN_SHARED_FINGERPRINTS)
            .groupBy("match_no")
            .agg(
                F.min("match_id").alias("match_id"),
                F.bool_or(F.col("side") == side).alias("own"),
            )
        )
        active_match_no = (
            matches.agg(F.max("match_no")).first()[0] if still_recording else None
        )
        import_state = (
            F.when(F.col("own"), "known")
            .when((F.col("match_no") == active_match_no) & ~F.col("finished"), "open")
            .when(F.isnotnull("match_id"), "joined")
            .otherwise("added")
        )
        plan_columns = {
            "side": F.lit(side),
            "import_state": import_state,
            "match_id": F.coalesce("match_id", "own_id"),
        }
        return materialize(
            matches.join(existing_matches, "match_no", "left").withColumns(plan_columns)
        )

    def _add_matches(
        self,
        records: DataFrame,
        plan: DataFrame,
        explicit_settings: Mapping[str, object],
    ) -> None:
        frames = records.where(F.col("import_state") == "added").select(*FRAME_COLUMNS)
        settings = (
            plan.select(
                "match_id",
                F.coalesce("started_at", F.current_timestamp()).alias("started_at"),
            )
            .join(inferred_settings.infer_settings(frames), "match_id")
            .join(self.read("match_settings"), "match_id", "anti")
        )
        self._append("frames", frames)
        self._append(
            "match_settings",
            settings.withColumns(
                {name: F.lit(value) for name, value in explicit_settings.items()}
            ),
        )

    def _placed(self, records: DataFrame, plan: DataFrame) -> DataFrame:
        """Return the records that match a stored frame, and append the rest to ``unplaced``.

        Stored frames are filtered to ``joined`` matches before they are shuffled.
        """
        is_joined = F.col("import_state") == "joined"
        join_keys = [*FRAME_KEY, *GAMEPLAY_COLUMNS]
        if plan.where(is_joined).isEmpty():
            return records
        stored_frames = skew_safe_semi_join(
            self.read("frames"),
            plan.where(is_joined).select("match_id"),
            spread_by="seq",
        )
        frame_lookup = stored_frames.select(
            *join_keys, F.lit(True).alias("found")
        ).distinct()
        flagged_records = materialize(
            records.where(is_joined).join(frame_lookup, join_keys, "left")
        )
        self._append("unplaced", flagged_records.where(F.isnull("found")))
        return records.where(~is_joined).unionByName(
            flagged_records.where("found").drop("found")
        )

    def _add_recording(
        self,
        records: DataFrame,
        plan: DataFrame,
        explicit_settings: Mapping[str, object],
    ) -> None:
        matches_to_import = plan.where(F.col("import_state").isin("added", "joined"))
        match_lookup = matches_to_import.select(
            "match_no", "match_id", "side", "import_state"
        )
        new_records = materialize(
            join_lookup(
                align_frames(records), match_lookup, ["match_no"], spread_by="seq"
            ).dropna(subset="match_id")
        )
        self._add_matches(new_records, plan, explicit_settings)
        self._append(
            "actions",
            self._placed(new_records, plan).where(F.col("side") != OBSERVER).drop("ts"),
        )
        self._append(
            "imports", matches_to_import.withColumn("mark", F.explode("marks"))
        )

    def add(
        self,
        records: DataFrame,
        explicit_settings: Mapping[str, object],
        still_recording: bool = False,
    ) -> DataFrame:
        """Import each side's reconstructed records and return a report with the import state of each match.

        A match is ``added``, ``joined`` to another side's recording of it, or already ``known`` from this side. With
        ``still_recording``, a recording's last match stays ``open`` for a later import unless it is finished.
        ``explicit_settings`` supplies the settings that cannot be inferred from gameplay. A match without timestamps
        uses the import time as its start time.
        """
        report = self._spark.createDataFrame([], _REPORT_SCHEMA)
        for side in (*rules.SIDES, OBSERVER):
            recording = records.where(F.col("side") == side).fillna(_COLUMN_DEFAULTS)
            if not recording.isEmpty():
                plan = self._plan(recording, side, still_recording)
                self._add_recording(recording, plan, explicit_settings)
                report = report.union(plan.select(*report.columns))
        return report
