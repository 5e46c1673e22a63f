"""Read nested records from directories of JSON Lines files, the game's output format for replays and results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallylab.functions.text import first_failed_check, parse_json_object
from rallylab.operators.relational import with_columns_evaluated_once
from rallylab.schemas import TABLE_SCHEMAS
from rallylab.sources.catalog import read_table
from rallylab.sources.tables import KeyedTable

UNREADABLE = "file_name string, line string, reason string"

_REQUIRED_FIELDS = {
    "replays": ("match_id", "seq", "frame"),
    "result_docs": ("doc_id", "match_id", "ended_at"),
}


def quarantine(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Return the quarantine table for unreadable lines from all files loaded into ``out_dir``."""
    return KeyedTable(
        spark, f"{out_dir}/unreadable_lines", UNREADABLE, ["file_name", "line"]
    )


def read_records(
    spark: SparkSession, data_dir: str, table_name: str, jsonl_dir: str | None
) -> tuple[DataFrame, DataFrame]:
    """Read records from the files in ``jsonl_dir`` if it is set, otherwise from the table ``table_name``.

    Return the records, each with its ``file_name``, and the unreadable lines (``UNREADABLE``). Blank
    lines and unknown fields are ignored.
    """
    file_name = F.col("_metadata.file_path").alias("file_name")
    if not jsonl_dir:
        return (
            read_table(spark, data_dir, table_name).select("*", file_name),
            spark.read.schema(UNREADABLE).parquet(),
        )

    lines = spark.read.text(jsonl_dir, recursiveFileLookup=True).select(
        file_name, F.col("value").alias("line")
    )
    schema = f"{TABLE_SCHEMAS[table_name]}, misfit string"
    record = parse_json_object(
        F.col("line"), schema, columnNameOfCorruptRecord="misfit"
    )
    checks = {
        "not one JSON object": F.col("record").isNotNull(),
        "a field of the wrong type": F.col("record.misfit").isNull(),
        **{
            f"no {field}": F.col("record")[field].isNotNull()
            for field in _REQUIRED_FIELDS[table_name]
        },
    }
    parsed = with_columns_evaluated_once(
        lines.where(F.trim("line") != ""), record=record
    ).withColumn("reason", first_failed_check(checks))
    return (
        parsed.where(F.col("reason").isNull())
        .select("record.*", "file_name")
        .drop("misfit"),
        parsed.where(F.col("reason").isNotNull())
        .select("file_name", "line", "reason")
        .distinct(),
    )
