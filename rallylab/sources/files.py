"""Helpers for any Hadoop-compatible file system, and a reader that loads raw text files as numbered lines."""

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under ``folder`` that match a glob pattern."""
    filesystem, hadoop_path = _get_filesystem_and_path(
        spark, re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(folder)) + "/" + pattern
    )
    return [
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or []
    ]


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` qualified with Spark's scheme and host, so that it resolves identically on every node."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def touch(spark: SparkSession, path: str) -> None:
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    filesystem.create(hadoop_path, False).close()


def make_folder(spark: SparkSession, path: str) -> None:
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete ``path``. Intended only for scratch directories written by the current run."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    filesystem.delete(hadoop_path, True)


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Return a short hash that changes whenever a file under ``paths`` is added, removed or rewritten."""
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return listing.agg(
        F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
    ).first()[0]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into the columns ``line_id``, ``file_name``, ``received_at`` and ``line``.

    ``line_id`` is the zero-based line number within each file, so it is independent of the other files.
    ``received_at`` is the file's modification time. Only per-split line counts are aggregated; no text is sorted.
    """
    split_key = ["file_name", "offset"]
    lines = spark.read.text(path, recursiveFileLookup=True).select(
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("offset"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )
    lines_before = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("offset")
    ) - F.col("lines")
    id_offsets = (
        lines.groupBy(*split_key)
        .agg(F.min("place").alias("first_place"), F.count("*").alias("lines"))
        .select(*split_key, (lines_before - F.col("first_place")).alias("shift"))
    )
    line_id = (F.col("place") + F.col("shift")).alias("line_id")
    return lines.join(id_offsets, split_key, "left").select(
        line_id, "file_name", "received_at", "line"
    )
