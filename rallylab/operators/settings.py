"""Validate match settings and join them to other tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylab import rules
from rallylab.functions.chunks import chunk_id, chunk_start_seq
from rallylab.functions.sides import side_column
from rallylab.operators.relational import estimate_size_bytes, fits_broadcast
from rallylab.operators.sequences import block_index, join_chunks
from rallylab.workspace import materialize

AGENT_COLUMNS = ("agent_1p", "agent_2p")

_PREFILTER_MIN_BYTES = 256 << 10


def _with_defaults(df: DataFrame, setting_names: tuple[str, ...]) -> DataFrame:
    defaults = {
        name: value
        for name, value in rules.SETTING_DEFAULTS.items()
        if name in setting_names
    }
    return df.withColumns(
        {name: F.coalesce(name, F.lit(value)) for name, value in defaults.items()}
    )


def validate_settings(settings: DataFrame) -> DataFrame:
    """Fill missing settings with defaults and list the ones the game would reject in ``errors``."""
    checks = {"difficulty": F.col("difficulty").isin(*rules.DIFFICULTIES)}
    checks |= {
        name: F.col(name).between(low, high)
        for name, (low, high) in rules.SETTING_RANGES.items()
    }
    with_default_count_df = settings.withColumn(
        "defaults_used", sum(F.col(name).isNull().cast("int") for name in checks)
    )
    errors = F.concat_ws(
        ",", *[F.when(~is_valid, name) for name, is_valid in checks.items()]
    )
    return _with_defaults(with_default_count_df, tuple(checks)).select(
        "match_id",
        *checks,
        "defaults_used",
        errors.alias("errors"),
        (errors == "").alias("valid"),
        (F.col("difficulty") == rules.EASY).alias("easy_warning"),
    )


def with_settings(df: DataFrame, settings: DataFrame, *setting_names: str) -> DataFrame:
    """Left-join settings to a table with only a few rows per match, filling missing values with defaults."""
    return _with_defaults(
        df.join(settings.select("match_id", *setting_names), "match_id", "left"),
        setting_names,
    )


def select_settings_for_log(
    settings: DataFrame, log: DataFrame, *setting_names: str
) -> DataFrame:
    """Select columns from ``settings`` and, if the table is large, filter it to the matches in ``log``.

    A log may cover only a small fraction of all matches. The filtered settings are materialized so that the
    decision to broadcast them uses their actual size.
    """
    lookup_df = settings.select("match_id", *setting_names)
    if estimate_size_bytes(lookup_df) < _PREFILTER_MIN_BYTES:
        return lookup_df
    return materialize(
        lookup_df.join(
            log.select("match_id").distinct().hint("merge"), "match_id", "semi"
        )
    )


def with_settings_skew_safe(
    df: DataFrame, settings: DataFrame, *setting_names: str, log: DataFrame
) -> DataFrame:
    """Join settings like :func:`with_settings`, for tables that may be heavily skewed on ``match_id``.

    Settings within the broadcast threshold are broadcast. Otherwise they are replicated to each chunk of their
    match, so that the join key is never ``match_id`` alone. The chunks are read from ``log``, the source table
    of ``df``, because scanning two of its columns is cheaper than recomputing ``df``.
    """
    lookup_df = settings.select("match_id", *setting_names)
    if fits_broadcast(lookup_df):
        return _with_defaults(
            df.join(F.broadcast(lookup_df), "match_id", "left"), setting_names
        )
    chunk_settings_df = (
        log.select("match_id", chunk_id())
        .groupBy("match_id", block_index(log, chunk_start_seq()).alias("block"))
        .agg(F.min("chunk").alias("low"), F.max("chunk").alias("high"))
        .join(lookup_df, "match_id")
        .repartition("match_id", "block")
        .select(
            "match_id",
            F.explode(F.sequence("low", "high")).alias("chunk"),
            *setting_names,
        )
    )
    return _with_defaults(
        join_chunks(df, chunk_settings_df).select(*df.columns, *setting_names),
        setting_names,
    )


def with_agent_name(df: DataFrame, side_col: str = "side") -> DataFrame:
    """Add ``agent``, the name of the agent playing the side in ``side_col``, and drop rows where it is null."""
    return df.withColumn("agent", side_column("agent_{}", side_col)).where(
        F.col("agent").isNotNull()
    )
