"""Parse JSON Lines observation logs and upsert them into a frames table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rallylab import rules
from rallylab.functions.chunks import chunk_id
from rallylab.functions.text import (
    first_failed_check,
    parse_timestamp,
    parse_json_object,
)
from rallylab.operators.relational import (
    with_columns_evaluated_once,
    skew_safe_semi_join,
    get_latest_records,
    repartition_if_small,
)
from rallylab.operators.sequences import deduplicate_by_seq
from rallylab.schemas import (
    FRAME_COLUMNS,
    FRAME_KEY,
    FRAME_TYPES,
    FRAME_VALUES,
    FRAME_SCHEMA,
    SCENE_PAIRS,
    SCENE_SCALARS,
)
from rallylab.sources import files
from rallylab.sources.tables import KeyedTable, MatchRanges
from rallylab.workspace import cached, materialize

_SCENE_TYPES = {name: FRAME_TYPES[name] for name in SCENE_SCALARS} | dict.fromkeys(
    SCENE_PAIRS, "array<int>"
)
_SCENE_FIELDS_DDL = ", ".join(
    f"{name}: {data_type}" for name, data_type in _SCENE_TYPES.items()
)
_RECORD_TYPE = f"struct<match_id: bigint, seq: bigint, ts: string, {_SCENE_FIELDS_DDL}, `1P`: struct<{_SCENE_FIELDS_DDL}>, `2P`: struct<{_SCENE_FIELDS_DDL}>>"
_ORIGIN_TYPE = "struct<received_at: timestamp, file_name: string>"
_VERSION_COLUMNS = ("origin", "line_id")
_LINE_KEY = ["file_name", "line_id", "digest"]
_SEEN_LINES_SCHEMA = (
    "file_name string, line_id bigint, digest bigint, received_at timestamp"
)

REJECTED_LINES_SCHEMA = "line_id bigint, file_name string, line string, reason string"


def _is_pair(values: Column) -> Column:
    return (
        (F.array_size(values) == 2)
        & F.get(values, 0).isNotNull()
        & F.get(values, 1).isNotNull()
    )


def parse_lines(
    lines: DataFrame, *passthrough_columns: str, keyed: bool = True
) -> DataFrame:
    """Flatten each line into the frame columns. An invalid line gets a rejection ``reason`` and keeps its raw text.

    ``match_id`` and ``seq`` are required only when ``keyed`` is true.
    """
    lines = repartition_if_small(lines, "line_id")
    parsed = with_columns_evaluated_once(
        lines, record=parse_json_object(F.col("line"), _RECORD_TYPE)
    )
    record, scene = F.col("record"), F.col("scene")
    top_level_scene = F.struct(*[record[name].alias(name) for name in _SCENE_TYPES])
    reason = first_failed_check(
        {
            "not one JSON object": record.isNotNull(),
            **{f"bad {name}": record[name].isNotNull() for name in FRAME_KEY if keyed},
            **{
                f"bad {name}": scene[name].isNotNull()
                for name in ("frame", "ball_served")
            },
            "bad status": scene["status"].isin(rules.ALIVE, *rules.OUTCOMES),
            "bad serving_side": scene["serving_side"].isin(*rules.SIDES),
            **{
                f"bad {name}": _is_pair(scene[name])
                for name in SCENE_PAIRS
                if name != "blocker"
            },
        }
    )
    flat_columns = {name: record[name] for name in FRAME_KEY} | {
        "ts": parse_timestamp(record["ts"])
    }
    flat_columns |= {name: scene[name] for name in SCENE_SCALARS}
    for name, columns in SCENE_PAIRS.items():
        flat_columns |= {
            column: F.when(_is_pair(scene[name]), F.get(scene[name], i))
            for i, column in enumerate(columns)
        }

    return with_columns_evaluated_once(
        parsed, scene=F.coalesce(record["1P"], record["2P"], top_level_scene)
    ).select(
        *[flat_columns[name].alias(name) for name in FRAME_COLUMNS],
        "line_id",
        (
            F.col("origin")
            if "origin" in lines.columns
            else F.lit(None).cast(_ORIGIN_TYPE).alias("origin")
        ),
        "file_name",
        F.when(reason.isNotNull(), F.col("line")).alias("line"),
        reason.alias("reason"),
        *passthrough_columns,
    )


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(
        *FRAME_COLUMNS, "line_id", "origin"
    )


def rejected(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(
        "line_id", "file_name", "line", "reason"
    )


def get_latest_frames(parsed: DataFrame) -> DataFrame:
    """Return one frame per observation, taken from its latest valid line."""
    return get_latest_records(accepted(parsed), FRAME_KEY, F.struct(*_VERSION_COLUMNS))


class SceneStore:
    """A flat ``frames`` table loaded from raw lines, with a ``quarantine`` table for invalid lines.

    Among lines from a table, the highest ``line_id`` takes precedence. Lines from files override those, and are ordered
    by the file's timestamp when the line was first loaded, then by file name and position in the file. Loading is
    therefore idempotent and order-independent, and appending to an old file does not make its earlier lines newer.
    """

    schema = f"{FRAME_SCHEMA}, line_id bigint, origin {_ORIGIN_TYPE}"

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._first_seen = KeyedTable(
            spark, f"{path}/first_seen", _SEEN_LINES_SCHEMA, _LINE_KEY
        )
        self.frames = KeyedTable(
            spark, f"{path}/frames", self.schema, FRAME_KEY, newest=_VERSION_COLUMNS
        )
        self.quarantine = KeyedTable(
            spark,
            f"{path}/quarantine",
            REJECTED_LINES_SCHEMA,
            ["file_name", "line_id", "line"],
        )

    def load(self, lines: DataFrame, batch_id: int | None = None) -> None:
        with cached(parse_lines(lines)) as parsed:
            self.take(parsed, batch_id)

    def load_files(self, path: str) -> None:
        """Load the files under ``path``. Previously loaded lines keep their original ``received_at`` timestamp."""
        lines = files.read_lines(self._spark, path).withColumn(
            "digest", F.xxhash64("line")
        )
        seen_lines = self._first_seen.read().withColumnRenamed("received_at", "seen_at")
        with cached(lines.join(seen_lines, _LINE_KEY, "left")) as timestamped_lines:
            self._first_seen.upsert(
                timestamped_lines.where(F.isnull("seen_at")).select(
                    *_LINE_KEY, "received_at"
                )
            )
            origin = F.struct(
                F.coalesce("seen_at", "received_at").alias("received_at"), "file_name"
            )
            self.load(timestamped_lines.withColumn("origin", origin))

    def take(self, parsed: DataFrame, batch_id: int | None = None) -> None:
        self.quarantine.upsert(rejected(parsed).distinct(), batch_id)
        self.frames.upsert(self._rows(parsed), batch_id)

    def read(self) -> DataFrame:
        return self.frames.read().drop("origin")

    def _rows(self, parsed: DataFrame) -> DataFrame:
        return get_latest_frames(parsed)


class MergedSceneStore(SceneStore):
    """A store initialized from ``baseline_frames`` that records in ``change`` how each row differs from the baseline."""

    schema = f"{SceneStore.schema}, change string"

    def __init__(self, spark: SparkSession, path: str, baseline_frames: DataFrame):
        super().__init__(spark, path)
        null_version_columns = {
            "line_id": F.lit(None).cast("long"),
            "origin": F.lit(None).cast(_ORIGIN_TYPE),
        }
        deduplicated = deduplicate_by_seq(baseline_frames, *FRAME_VALUES).select(
            *FRAME_COLUMNS
        )
        self.frames.create(
            deduplicated.withColumns(null_version_columns).withColumn(
                "change", F.lit("unchanged")
            )
        )

    def _rows(self, parsed: DataFrame) -> DataFrame:
        values = F.struct(*FRAME_VALUES)
        incoming_frames = get_latest_frames(parsed)
        # A batch affects few chunks. As long as their keys can be broadcast, the rest of the table is never shuffled.
        affected_chunks = materialize(
            accepted(parsed).select("match_id", chunk_id()).distinct()
        )
        baseline_frames = self.frames.read(
            before=1, near=MatchRanges.of(affected_chunks)
        )
        candidate_frames = skew_safe_semi_join(
            baseline_frames.select("*", chunk_id()), affected_chunks, spread_by="chunk"
        )
        baseline_lookup = candidate_frames.select(*FRAME_KEY, values.alias("was"))
        baseline_values = F.col("was")
        change_type = (
            F.when(baseline_values.isNull(), "inserted")
            .when(baseline_values == values, "unchanged")
            .otherwise("updated")
        )
        return (
            incoming_frames.join(baseline_lookup, FRAME_KEY, "left")
            .withColumn("change", change_type)
            .drop("was")
        )
