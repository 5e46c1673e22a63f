"""SparkSession configuration tuned for these jobs. Job results do not depend on it."""

from pyspark.sql import SparkSession

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_STARTUP_CONF = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every expression slows down building large query plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Logs compress to a few bytes per row and bitmasks to even less, so partition sizes are set below Spark's defaults.
_DEFAULT_SQL_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Omit ``master`` under spark-submit, whose SQL settings override the defaults here."""
    builder = SparkSession.builder.appName("rallylab").config(
        map={**_STARTUP_CONF, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    existing_conf = spark.conf.getAll
    for key in _DEFAULT_SQL_CONF.keys() - existing_conf.keys():
        spark.conf.set(key, _DEFAULT_SQL_CONF[key])
    return spark
