"""Task-level streaming I/O on the shared file system, for formats that Spark has no writer for.

Each task attempt writes uniquely named files and reports them as rows. Spark commits the rows of one attempt per
task to a *manifest*, and readers use only the manifest, so failed or duplicate attempts never affect the result.
"""

import re
import uuid
from collections.abc import Callable

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallylab.sources import files
from rallylab.sources.tables import VersionedFolder


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))


def open_file(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_uri(uri)
    return filesystem.open_input_file(path)


def create_file(folder_uri: str, number: int, suffix: str) -> tuple[str, pa.NativeFile]:
    """Create a file for the current task and return its name and stream. Names sort by partition, then ``number``."""
    filesystem, folder = _resolve_uri(folder_uri)
    filesystem.create_dir(folder)
    name = f"{TaskContext.get().partitionId():07d}-{number:05d}-{uuid.uuid4().hex[:12]}{suffix}"
    return name, filesystem.open_output_stream(
        f"{folder}/{name}", compression=None, buffer_size=1 << 20
    )


def publish_files(
    spark: SparkSession, path: str, write_fn: Callable[[str], DataFrame]
) -> DataFrame:
    """Replace the files at ``path`` and return their manifest.

    ``write_fn`` takes the URI of a new folder and returns a DataFrame that writes the files, with one row per ``file``.
    """

    def write_version(version_path: str) -> None:
        write_fn(files.qualified_uri(spark, f"{version_path}/files")).write.parquet(
            f"{version_path}/manifest"
        )

    VersionedFolder(spark, path).commit(write_version)
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest manifest published at ``path`` and add each file's ``uri``."""
    version_path = VersionedFolder(spark, path).latest_path()
    folder_uri = files.qualified_uri(spark, f"{version_path}/files")
    return spark.read.parquet(f"{version_path}/manifest").withColumn(
        "uri", F.concat(F.lit(f"{folder_uri}/"), "file")
    )


def repartition_by_file(manifest: DataFrame) -> DataFrame:
    """Range-partition by ``uri`` with one partition per row, since each row represents a whole file."""
    return manifest.repartitionByRange(max(manifest.count(), 1), "uri")
