"""Generic DataFrame helpers with no game-specific logic."""

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MIN_SPLIT_BYTES = 4 << 20
_MAX_HASHED_INPUT_PER_TASK = 8 << 20
_ROWS_PER_TASK = 1 << 19


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes for a stored table. Does not trigger a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_input_sizes(df: DataFrame) -> list[int]:
    """Return the size in bytes of each source table of ``df``. Does not trigger a job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return [
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    ]


def get_broadcast_threshold(df: DataFrame) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasting is off."""
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def fits_broadcast(df: DataFrame) -> bool:
    return estimate_size_bytes(df) <= get_broadcast_threshold(df)


def repartition_if_small(df: DataFrame, *key: Column | str) -> DataFrame:
    """Repartition an input too small to be split by size, to parallelize expensive work. Large inputs are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *key)
        if estimate_size_bytes(df) < parallelism * _MIN_SPLIT_BYTES
        else df
    )


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that they are evaluated once, however often later steps reference them.

    The columns are produced by a single-row generator, which Catalyst cannot inline into downstream filters. The
    generator also starts a new method in the generated code, keeping each method small enough for JIT compilation.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*[value.alias(name) for name, value in columns.items()]))
        ),
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(df: DataFrame) -> int:
    """Estimate the shuffle partitions needed for each to fit in memory. Runs a count, so ``df`` should be cheap to count."""
    return max(get_shuffle_partitions(df), math.ceil(df.count() / _ROWS_PER_TASK))


def hint_hash_join_if_small(build_df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join built on ``build_df`` if it safely fits in memory, to avoid sorting the other side.

    The hash table cannot spill, so the hint applies only if the source files total at most a few megabytes per task.
    Otherwise Spark uses a sort-merge join.
    """
    fits_in_memory = sum(
        get_input_sizes(build_df)
    ) <= _MAX_HASHED_INPUT_PER_TASK * get_shuffle_partitions(build_df)
    return build_df.hint("shuffle_hash") if fits_in_memory else build_df


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], spread_by: str
) -> DataFrame:
    """Left-join ``lookup_df``, which has one row per key, to ``df``, which may be arbitrarily skewed.

    The lookup is broadcast if it is within the broadcast threshold. Otherwise ``df`` is salted on the ``spread_by``
    column and each lookup row is replicated for the salts that occur with its key, which reads ``df`` twice.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(key), "left")
    salted_df = df.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), F.lit(get_shuffle_partitions(df)))
    )
    replicated_df = (
        salted_df.select(*key, "_salt").distinct().join(lookup_df, list(key))
    )
    return salted_df.join(replicated_df, [*key, "_salt"], "left").drop("_salt")


def skew_safe_semi_join(df: DataFrame, keys: DataFrame, spread_by: str) -> DataFrame:
    """Semi-join ``df`` on all columns of ``keys``, handling hot keys as :func:`join_lookup` does."""
    if fits_broadcast(keys):
        return df.join(F.broadcast(keys), keys.columns, "semi").select(*df.columns)
    lookup_df = keys.distinct().withColumn("_wanted", F.lit(True))
    return (
        join_lookup(df, lookup_df, keys.columns, spread_by)
        .where("_wanted")
        .select(*df.columns)
    )


def get_latest_records(
    df: DataFrame, key: Sequence[str], order_col: Column | str
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_col``. Tied rows must be identical."""
    latest_values = [
        F.max_by(name, order_col).alias(name) for name in df.columns if name not in key
    ]
    return df.groupBy(*key).agg(*latest_values).select(*df.columns)


def split_into_periods(
    df: DataFrame, timestamp_col: str, num_periods: int
) -> list[DataFrame]:
    """Split ``df`` into equal-length periods by ``timestamp_col``. Rows with a null timestamp are dropped."""
    micros = F.unix_micros(timestamp_col)
    min_micros, max_micros = df.agg(F.min(micros), F.max(micros)).first()
    if min_micros is None:
        return []
    bounds = [
        F.timestamp_micros(
            F.lit(min_micros + (max_micros + 1 - min_micros) * index // num_periods)
        )
        for index in range(num_periods + 1)
    ]
    return [
        df.where((F.col(timestamp_col) >= start) & (F.col(timestamp_col) < end))
        for start, end in pairwise(bounds)
    ]


def with_period(df: DataFrame, timestamp_col: str, num_periods: int) -> DataFrame:
    """Like :func:`split_into_periods`, but return one DataFrame with a chronologically numbered ``period`` column."""
    micros = F.unix_micros(timestamp_col)
    min_micros, max_micros = df.agg(F.min(micros), F.max(micros)).first()
    bucket = F.width_bucket(
        micros, F.lit(min_micros), F.lit(max_micros), F.lit(num_periods)
    )
    return df.where(F.col(timestamp_col).isNotNull()).withColumn(
        "period", F.least(bucket, F.lit(num_periods))
    )


def diff_by_key(before: DataFrame, after: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return every key from either DataFrame with its values in ``after`` and a ``change`` column.

    ``change`` is inserted, deleted, updated or unchanged. The comparison is null-safe, and deleted rows have null values.
    """
    value_cols = [name for name in after.columns if name not in key]
    old_df = before.select(*key, F.struct(*value_cols).alias("old"))
    new_df = after.select(*key, F.struct(*value_cols).alias("new"))
    change_type = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new").isNull(), "deleted")
        .when(F.col("old") == F.col("new"), "unchanged")
        .otherwise("updated")
    )
    return old_df.join(new_df, list(key), "full").select(
        *key, "new.*", change_type.alias("change")
    )
