"""Shared storage for intermediate results and for outputs without an explicit path."""

import atexit
import functools
import logging
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from rallylab.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_MAX_CONCURRENT_JOBS = 64


def shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder that lasts as long as the process. On a
    cluster the setting is required, because files on one machine would be lost with it.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not configured_dir and not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
        )
    return configured_dir or _local_temp_folder()


@functools.cache
def _local_temp_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="rallylab-")
    logging.getLogger(__name__).warning(
        "%s is not set. Outputs without a path go to %s, which is removed at exit.",
        SHARED_FOLDER_SETTING,
        temp_dir,
    )
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique path for intermediate data, which is only needed while the job's result is in use."""
    return f"{shared_folder(spark)}/rallylab/scratch/{uuid.uuid4().hex}"


def run_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return a job's output directory: ``out_dir`` if given, otherwise a unique path under the shared directory."""
    return out_dir or f"{shared_folder(spark)}/rallylab/runs/{uuid.uuid4().hex}"


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory and read them back, so the result survives executor loss.

    Unlike ``DataFrame.checkpoint``, this gives the optimizer accurate size statistics. A checkpoint inherits its
    plan's size estimate, whose digit count multiplies with every join in an iterative job until planning stalls.
    """
    path = scratch_folder(rows.sparkSession)
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class IterationCheckpointer:
    """Materializes each iteration of a loop and deletes the previous checkpoint, so only the latest is readable."""

    def __init__(self):
        self._written = None

    def advance(self, rows: DataFrame) -> DataFrame:
        spark = rows.sparkSession
        previous_path = self._written
        path = scratch_folder(spark)
        rows.write.parquet(path)
        self._written = path
        if previous_path:
            files.remove(spark, previous_path)
        return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context, e.g. while writing several outputs from them."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def overridden(spark: SparkSession, settings: dict[str, str | int]) -> Iterator[None]:
    """Temporarily override session config. A stream started in the context keeps the overrides until it stops."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def small_job_concurrency(spark: SparkSession) -> int:
    """Return how many one- or two-task jobs saturate the cluster, capped to avoid overloading the driver."""
    return min(spark.sparkContext.defaultParallelism, _MAX_CONCURRENT_JOBS)


def run_concurrently(
    spark: SparkSession, action: Callable, items: Iterable, max_workers: int = 4
) -> list:
    """Run one Spark action per item in a thread pool, so that small stages of different jobs overlap."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
