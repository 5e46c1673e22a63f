"""Read and write CSV training sets, one per side. Each record holds the frame columns, then the command label."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallylab import rules
from rallylab.functions.commands import command
from rallylab.functions.text import first_failed_check, parse_as
from rallylab.operators.relational import (
    with_columns_evaluated_once,
    repartition_if_small,
)
from rallylab.schemas import FRAME_COLUMNS, FRAME_KEY, FRAME_TYPES, FRAME_SCHEMA
from rallylab.sources.catalog import read_table
from rallylab.sources.compression import text_writer
from rallylab.sources.tables import VersionedFolder

FIELDS = (*FRAME_COLUMNS, "action")
NULLABLE_FIELDS = ("blocker_x", "blocker_y")
_CSV_OPTIONS = {
    "header": "true",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Escape line breaks so that files stay splittable. ``serving_side`` is the only free-text field.
_ESCAPES = {"%": "%25", "\n": "%0A", "\r": "%0D"}


def write_datasets(labelled_df: DataFrame, path: str) -> None:
    """Replace the datasets at ``path`` with CSV files partitioned by side, gzipped if they are large."""
    serving_side = F.col("serving_side")
    for char, escaped in _ESCAPES.items():
        serving_side = F.replace(serving_side, F.lit(char), F.lit(escaped))
    # The writer has to sort by side anyway, and frames compress best in sequence order.
    df = (
        labelled_df.select(*FIELDS, "side")
        .withColumn("serving_side", serving_side)
        .sortWithinPartitions("side", *FRAME_KEY)
    )
    VersionedFolder(labelled_df.sparkSession, path).commit(
        text_writer(df).options(**_CSV_OPTIONS).partitionBy("side").csv
    )


def read_datasets(spark: SparkSession, path: str) -> DataFrame:
    """Read the datasets written by :func:`write_datasets`, including the ``side`` partition column."""
    serving_side = F.coalesce("serving_side", F.lit(""))
    for char, escaped in reversed(_ESCAPES.items()):
        serving_side = F.replace(serving_side, F.lit(escaped), F.lit(char))
    reader = spark.read.schema(f"{FRAME_SCHEMA}, action string, side string").options(
        **_CSV_OPTIONS
    )
    df = reader.csv(VersionedFolder(spark, path).latest_path())
    return df.withColumn("serving_side", serving_side).select(
        *FRAME_COLUMNS, "side", "action"
    )


def read_collected_lines(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Read the raw lines of each side's CSV files, assigning ids that are unique within this read."""
    side_dfs = [
        spark.read.text(path, recursiveFileLookup=True).select(
            "_metadata.file_path", F.lit(side), "value"
        )
        for side, path in paths.items()
    ]
    lines = reduce(DataFrame.union, side_dfs).toDF("file_name", "side", "line")
    return lines.select(F.monotonically_increasing_id().alias("line_id"), "*")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse collected lines into typed columns by position. An invalid line gets a ``reason`` and keeps its raw text.

    Headers and empty lines are skipped wherever they occur. Lines are split on every comma, because
    collectors never quote values and an unbalanced quote must not merge fields.
    """
    records_df = lines.where(
        (F.col("line") != "") & ~F.col("line").startswith(f"{FIELDS[0]},")
    )
    raw_cols = {name: F.get("fields", index) for index, name in enumerate(FIELDS)}
    parsed_cols = {
        name: parse_as(raw_cols[name], data_type).alias(name)
        for name, data_type in FRAME_TYPES.items()
    }
    # ``ts`` is the slowest field to parse and no check needs it. Outside the struct, it is pruned unless a job reads it.
    typed_struct = F.struct(
        *[column for name, column in parsed_cols.items() if name != "ts"]
    )

    checks = {
        "unknown side": F.col("side").isin(*rules.SIDES),
        "wrong number of fields": F.size("fields") == len(FIELDS),
    }
    for name in FRAME_COLUMNS:
        if name != "ts":
            is_parsed = F.col("typed")[name].isNotNull()
            checks[f"bad {name}"] = (
                is_parsed | (raw_cols[name] == "")
                if name in NULLABLE_FIELDS
                else is_parsed
            )

    # Keep parsing and validation as separate steps. Fused with each other and a job's downstream features, they would
    # generate a method of over 8,000 bytes, which the JVM never JIT-compiles and so interprets for every line.
    typed_df = with_columns_evaluated_once(
        with_columns_evaluated_once(records_df, fields=F.split("line", ",")),
        typed=typed_struct,
    )
    return with_columns_evaluated_once(
        typed_df, reason=first_failed_check(checks)
    ).select(
        "line_id",
        "side",
        *[
            column if name == "ts" else f"typed.{name}"
            for name, column in parsed_cols.items()
        ],
        command(raw_cols["action"]).alias("action"),
        "file_name",
        F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
        "reason",
    )


def paths_by_side(csv_1p: str | None, csv_2p: str | None) -> dict[str, str]:
    return {side: path for side, path in zip(rules.SIDES, (csv_1p, csv_2p)) if path}


def load_collected_lines(
    spark: SparkSession,
    data_dir: str,
    csv_1p: str | None = None,
    csv_2p: str | None = None,
) -> DataFrame:
    """Load raw lines from each side's CSV path, or from the ``training_lines`` table if neither is given."""
    paths = paths_by_side(csv_1p, csv_2p)
    return (
        read_collected_lines(spark, paths)
        if paths
        else read_table(spark, data_dir, "training_lines")
    )


def parse_collected_lines(
    spark: SparkSession,
    data_dir: str,
    csv_1p: str | None = None,
    csv_2p: str | None = None,
) -> DataFrame:
    """Parse the lines returned by :func:`load_collected_lines`."""
    return parse_lines(
        repartition_if_small(
            load_collected_lines(spark, data_dir, csv_1p, csv_2p), "line_id"
        )
    )


def extract_candidate_keys(lines: DataFrame) -> DataFrame:
    """Parse only ``match_id`` and ``seq``. The result covers all valid lines and may include invalid ones."""
    leading_fields = F.split("line", ",", len(FRAME_KEY) + 1)
    key_cols = [
        parse_as(F.get("first", index), FRAME_TYPES[name]).alias(name)
        for index, name in enumerate(FRAME_KEY)
    ]
    return with_columns_evaluated_once(lines, first=leading_fields).select(*key_cols)


def accepted(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.where(F.col("reason").isNull()).select("line_id", "side", *FIELDS)


def rejected(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.where(F.col("reason").isNotNull()).select(
        "line_id", "file_name", "side", "line", "reason"
    )
