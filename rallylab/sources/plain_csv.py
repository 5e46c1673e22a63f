"""Parse player-recorded CSV files, whose column order and names vary and are resolved from the header.

A header is a line that contains a known column name and no integer field. It applies to the lines after it, so a file
may hold the output of several runs with different columns. Files are scanned twice, without shuffling the data lines:
first to find the few headers that change the layout, then to parse each line using the header that precedes it.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rallylab.functions.commands import command
from rallylab.functions.text import first_failed_check, parse_as
from rallylab.operators.relational import with_columns_evaluated_once, join_lookup
from rallylab.schemas import FRAME_TYPES
from rallylab.sources.training_csv import FIELDS, NULLABLE_FIELDS
from rallylab.workspace import materialize

OWN_PADDLE_COLUMN = "platform_x"
TRAINING_COLUMNS = (
    "status",
    "ball_x",
    "ball_y",
    "ball_vx",
    "ball_vy",
    OWN_PADDLE_COLUMN,
    "blocker_x",
    "blocker_y",
    "action",
)

# Sort key for one side's lines: file name, then position within the file.
ORDER_COLUMNS = ("file_name", "split_start", "place")

# Alternative column names used by recorders. ``OWN_PADDLE_COLUMN`` resolves to the paddle column of the file's side.
COLUMN_ALIASES = {
    "ball_speed_x": "ball_vx",
    "ball_speed_y": "ball_vy",
    "command": "action",
    "label": "action",
}

_INTEGER_FIELD_PATTERN = r"(?:\A|,)-?[0-9]+(?:,|\z)"
_KNOWN_COLUMN_PATTERN = rf'(?i)(?:\A|,)[\s"\ufeff]*(?:{"|".join([*FIELDS, *COLUMN_ALIASES, OWN_PADDLE_COLUMN])})[\s"]*(?:,|\z)'
_FILE_KEY = ["side", "file_name"]


def _lines(spark: SparkSession, paths_by_side: Mapping[str, str]) -> DataFrame:
    def read_side(side: str, path: str) -> DataFrame:
        split_start = F.col("_metadata.file_block_start")
        row_id = F.monotonically_increasing_id()
        position = F.struct(split_start.alias("split_start"), row_id.alias("place"))
        raw_lines = spark.read.text(path, recursiveFileLookup=True)
        return raw_lines.select(
            F.lit(side), "_metadata.file_path", position, "value"
        ).toDF(*_FILE_KEY, "position", "line")

    return reduce(
        DataFrame.union, map(read_side, paths_by_side, paths_by_side.values())
    ).where(F.trim("line") != "")


def _is_header() -> Column:
    return ~F.col("line").rlike(_INTEGER_FIELD_PATTERN) & F.col("line").rlike(
        _KNOWN_COLUMN_PATTERN
    )


def _fields() -> Column:
    """Split ``line`` into fields. Quoted fields may contain commas, stray quotes are literal, and no field spans lines."""
    raw_fields = F.regexp_extract_all(
        F.concat("line", F.lit(",")), F.lit(r'\G((?:"[^"]*+")++|[^,]*+),')
    )
    unquoted_fields = F.transform(
        raw_fields, lambda field: F.regexp_replace(field, r'(?s)\A"(.*)"\z', "$1")
    )
    return F.when(F.col("line").contains('"'), unquoted_fields).otherwise(
        F.split("line", ",")
    )


def _canonical_column_name(name: Column) -> Column:
    own_paddle = F.when(
        name == OWN_PADDLE_COLUMN,
        F.concat(F.lit("platform_"), F.lower("side"), F.lit("_x")),
    )
    return F.coalesce(
        own_paddle,
        *[F.when(name == alias, column) for alias, column in COLUMN_ALIASES.items()],
        name,
    )


def _parse_header_layouts(headers: DataFrame, needed: Sequence[str]) -> DataFrame:
    """Collect the headers that change each file's layout.

    A layout holds the column count (``width``), the indexes of ``FIELDS`` and any validation error (``flaw``).
    """
    column_names = F.transform(
        _fields(),
        lambda name: _canonical_column_name(
            F.lower(F.btrim(name, F.lit(' \t"\ufeff')))
        ),
    )

    def count_occurrences(name: str) -> Column:
        return F.size(
            F.filter(
                "names",
                lambda column_name: column_name == _canonical_column_name(F.lit(name)),
            )
        )

    checks = {f"no column {name}": count_occurrences(name) > 0 for name in needed}
    checks |= {f"two columns {name}": count_occurrences(name) < 2 for name in FIELDS}
    layout = F.struct(
        F.size("names").alias("width"),
        F.array(
            *[(F.array_position("names", name) - 1).cast("int") for name in FIELDS]
        ).alias("indexes"),
        first_failed_check(checks).alias("flaw"),
    )
    previous_layout = F.lag("layout").over(
        Window.partitionBy(*_FILE_KEY).orderBy("position")
    )
    return (
        with_columns_evaluated_once(headers, names=column_names)
        .select(*_FILE_KEY, "position", layout.alias("layout"))
        .withColumn("repeated", F.col("layout").eqNullSafe(previous_layout))
        .where(~F.col("repeated"))
        .groupBy(*_FILE_KEY)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("position", "layout")), asc=False
            ).alias("headers")
        )
    )


def parse_files(
    spark: SparkSession,
    paths_by_side: Mapping[str, str],
    needed: Sequence[str] = TRAINING_COLUMNS,
) -> DataFrame:
    """Parse each side's files into records with ``side``, ``ORDER_COLUMNS``, the frame columns and ``action``.

    Column names are matched ignoring case and padding. Unknown columns are ignored and missing ones are null. An
    invalid line gets a rejection ``reason`` and keeps its raw text, as do all lines under a header that lacks a
    ``needed`` column or has a duplicate column. Empty lines are skipped.
    """
    lines = _lines(spark, paths_by_side)
    layouts = materialize(_parse_header_layouts(lines.where(_is_header()), needed))
    records = join_lookup(
        lines.where(~_is_header()), layouts, _FILE_KEY, spread_by="position.split_start"
    )
    layout = F.get(
        F.filter("headers", lambda header: header["position"] < F.col("position")), 0
    )["layout"]

    raw_values = {
        name: F.get("fields", F.col("layout.indexes")[index])
        for index, name in enumerate(FIELDS)
    }
    typed_values = F.struct(
        *[
            parse_as(raw_values[name], data_type).alias(name)
            for name, data_type in FRAME_TYPES.items()
        ]
    )
    non_nullable_columns = [
        _canonical_column_name(F.lit(name))
        for name in needed
        if name not in NULLABLE_FIELDS
    ]
    checks = {
        "no header": F.isnotnull("layout"),
        "wrong number of fields": F.size("fields") == F.col("layout.width"),
    }
    for name in FRAME_TYPES:
        if name != "ts":
            is_empty_optional = (
                F.coalesce(raw_values[name], F.lit("")) == ""
            ) & ~F.lit(name).isin(non_nullable_columns)
            checks[f"bad {name}"] = F.col("typed")[name].isNotNull() | is_empty_optional
    reason = F.coalesce("layout.flaw", first_failed_check(checks))

    tokenized = with_columns_evaluated_once(records, layout=layout, fields=_fields())
    return with_columns_evaluated_once(
        with_columns_evaluated_once(tokenized, typed=typed_values), reason=reason
    ).select(
        *_FILE_KEY,
        "position.*",
        "typed.*",
        command(raw_values["action"]).alias("action"),
        F.when(F.isnotnull("reason"), F.col("line")).alias("line"),
        "reason",
    )


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.isnull("reason")).select("side", *ORDER_COLUMNS, *FIELDS)


def rejected(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.isnotnull("reason")).select(*_FILE_KEY, "line", "reason")
