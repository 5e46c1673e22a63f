"""Log tables bucketed by match and chunk, so that jobs can join them without a shuffle.

Frames and replies are shuffled once, on write. After that, a given chunk has the same bucket ID in every log, so
deduplication and the join of frames to replies run within the task that reads the bucket. Hashing on chunks rather
than whole matches avoids skew: a very long match is spread evenly across all buckets.

The logs are registered as external tables in the session catalog. No metastore is needed, because the directory
holds all the required metadata and any session can register them again.
"""

import functools
import hashlib
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rallylab.functions.chunks import CHUNK_KEY, chunk_id
from rallylab.schemas import TABLE_SCHEMAS
from rallylab.sources import files
from rallylab.sources.tables import VersionedFolder
from rallylab.workspace import run_concurrently

LOG_TABLES = ("frames", "actions", "key_presses")

_BUCKET_MARKER_PREFIX = "_BUCKETS_"
# A row takes a few bytes on disk but over a hundred in memory during deduplication, so size buckets by row count.
_ROWS_PER_BUCKET = 1 << 20
_MAX_BUCKETS = 1 << 16


def _suitable_count(*logs: DataFrame) -> int:
    """Return a power-of-two bucket count that uses all cores and meets the target bucket size, within Spark's limit."""
    parallelism = logs[0].sparkSession.sparkContext.defaultParallelism
    target_buckets = max(
        max(log.count() for log in logs) / _ROWS_PER_BUCKET, parallelism
    )
    return min(1 << math.ceil(math.log2(target_buckets)), _MAX_BUCKETS)


class BucketedLogs:
    """Bucketed store of the ``LOG_TABLES`` under ``path``, each with an additional ``chunk`` column.

    ``buckets`` is required only for a new store; an existing store keeps its bucket count until :meth:`compact`
    writes a new generation. A store opens at its latest generation and does not support concurrent writers.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self._root = path
        self._generations = VersionedFolder(spark, f"{path}/generations")
        if self._generations.versions():
            path = self._generations.latest_path()
        if buckets and not files.find(spark, path, f"{_BUCKET_MARKER_PREFIX}*"):
            files.touch(spark, f"{path}/{_BUCKET_MARKER_PREFIX}{buckets}")
        if not (markers := files.find(spark, path, f"{_BUCKET_MARKER_PREFIX}*")):
            raise FileNotFoundError(f"There are no bucketed logs in {path}.")
        # Keep the fully qualified path: the catalog would resolve a relative one against its warehouse directory.
        self._path, _, bucket_count = markers[0].rpartition(f"/{_BUCKET_MARKER_PREFIX}")
        self._spark = spark
        self.buckets = int(bucket_count)

    def _declare(self, name: str) -> str:
        table_dir = f"{self._path}/{name}"
        bucket_key = ", ".join(CHUNK_KEY)
        table = f"rallylab_{name}_{self.buckets}_{hashlib.sha256(table_dir.encode()).hexdigest()[:16]}"
        location = table_dir.replace("\\", "\\\\").replace("'", "\\'")
        files.make_folder(self._spark, table_dir)
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({TABLE_SCHEMAS[name]}, chunk bigint) USING parquet "
            f"CLUSTERED BY ({bucket_key}) SORTED BY ({bucket_key}, seq) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )
        return table

    def add(self, name: str, df: DataFrame) -> None:
        """Append rows to a log table, writing one new sorted file per bucket.

        Logs may contain duplicates, so a partially written batch is safe to retry.
        """
        chunked = df.select(*StructType.fromDDL(TABLE_SCHEMAS[name]).names, chunk_id())
        chunked.repartition(self.buckets, *CHUNK_KEY).write.insertInto(
            self._declare(name)
        )

    def read(self, name: str) -> DataFrame:
        table = self._declare(name)
        self._spark.catalog.refreshTable(table)
        return self._spark.table(table)

    def compact(self, buckets: int = 0) -> "BucketedLogs":
        """Deduplicate and rewrite the store as one sorted file per bucket, and return the compacted store.

        ``buckets`` must be a multiple of the current bucket count, or 0 to derive it from the data size. Each new
        bucket then reads from a single old one, which avoids a shuffle. The new generation becomes visible only once
        it is fully written, and the old one is left intact for existing readers.
        """
        buckets = buckets or self.buckets * max(
            _suitable_count(*map(self.read, LOG_TABLES)) // self.buckets, 1
        )
        if buckets < 0 or buckets % self.buckets:
            raise ValueError(
                f"The number of buckets must be a multiple of {self.buckets}."
            )

        def write_generation(folder: str) -> None:
            run_concurrently(
                self._spark,
                functools.partial(
                    self._copy, BucketedLogs(self._spark, folder, buckets)
                ),
                LOG_TABLES,
            )

        self._generations.commit(write_generation)
        return BucketedLogs(self._spark, self._root)

    def _copy(self, target: "BucketedLogs", name: str) -> None:
        self.read(name).distinct().write.insertInto(target._declare(name))

    def sizes(self, count_column: str) -> DataFrame:
        """Return the stored row count per ``log`` and match, in a column named ``count_column``."""
        key_dfs = [
            self.read(name).select(F.lit(name).alias("log"), "match_id")
            for name in LOG_TABLES
        ]
        return (
            functools.reduce(DataFrame.union, key_dfs)
            .groupBy("log", "match_id")
            .agg(F.count("*").alias(count_column))
        )


def store_logs(path: str, buckets: int = 0, **logs: DataFrame) -> BucketedLogs:
    """Append a batch to the store at ``path``. A new store uses ``buckets``, or is sized from the batch if it is 0."""
    spark = next(iter(logs.values())).sparkSession
    store = BucketedLogs(spark, path, buckets or _suitable_count(*logs.values()))
    run_concurrently(spark, lambda name: store.add(name, logs[name]), logs)
    return store
