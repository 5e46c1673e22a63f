"""Compression for large text outputs, which are 50 to 100 times the size of their source logs."""

from pyspark.sql import DataFrame, DataFrameWriter

from rallylab.operators.relational import get_input_sizes

GZIP_THRESHOLD_SETTING = "spark.rallylab.gzipFromBytes"

_DEFAULT_GZIP_THRESHOLD_BYTES = 8 << 20
# Gzip files are not splittable, so cap each file at what a single task should read.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 1 << 19,
}


def text_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that uses gzip if any input table of ``df`` is at least ``spark.rallylab.gzipFromBytes`` in size.

    Smaller outputs stay uncompressed so they can be opened directly. Spark reads both transparently.
    """
    threshold_bytes = int(
        df.sparkSession.conf.get(
            GZIP_THRESHOLD_SETTING, str(_DEFAULT_GZIP_THRESHOLD_BYTES)
        )
    )
    return (
        df.write.options(**_GZIP_OPTIONS)
        if max(get_input_sizes(df)) >= threshold_bytes
        else df.write
    )
