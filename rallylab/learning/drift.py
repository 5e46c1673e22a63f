"""Measure feature drift between a model's training data and the data it sees during play."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallylab.operators.examples import FEATURES
from rallylab.operators.sequences import with_running_aggregates
from rallylab.workspace import materialize

NUM_QUANTILES = 10
PSI_DRIFT_THRESHOLD = 0.25

_FEATURE_KEY = ["side", "feature"]


def _value_counts(examples_df: DataFrame, *group_cols: str) -> DataFrame:
    floored_df = examples_df.select(
        "side", *group_cols, *[F.floor(name).alias(name) for name in FEATURES]
    )
    return (
        floored_df.unpivot(["side", *group_cols], list(FEATURES), "feature", "value")
        .groupBy(*_FEATURE_KEY, *group_cols, "value")
        .count()
    )


def _compute_train_bins(train_df: DataFrame) -> DataFrame:
    """Compute the min, max and exact deciles (``cuts``, with cumulative counts in ``up_to``) per side and feature."""
    counts_df = materialize(_value_counts(train_df))
    totals_df = counts_df.groupBy(*_FEATURE_KEY).agg(
        F.sum("count").alias("train_examples"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
    )

    def decile_index(cumulative_count: Column) -> Column:
        return F.least(
            F.call_function(
                "div", cumulative_count * NUM_QUANTILES, F.col("train_examples")
            ),
            F.lit(NUM_QUANTILES - 1),
        )

    return (
        with_running_aggregates(
            counts_df, _FEATURE_KEY, "value", sums={"up_to": F.col("count")}
        )
        .join(F.broadcast(totals_df), _FEATURE_KEY)
        .where(
            decile_index(F.col("up_to")) > decile_index(F.col("up_to") - F.col("count"))
        )
        .groupBy(*totals_df.columns)
        .agg(F.sort_array(F.collect_list(F.struct("value", "up_to"))).alias("cuts"))
    )


def _smoothed_bin_proportions(cumulative_counts: Column, total_col: str) -> Column:
    """Return the Laplace-smoothed proportion of each bin, given the cumulative count at each cut point."""
    starts = F.array_prepend(cumulative_counts, 0)
    ends = F.array_append(cumulative_counts, F.col(total_col))
    return F.zip_with(
        starts,
        ends,
        lambda start, end: (end - start + 1) / (F.col(total_col) + F.col("bins")),
    )


def compute_feature_drift(train_df: DataFrame, play_df: DataFrame) -> DataFrame:
    """Compute each feature's population stability index (``psi``) per side and ``play_date``, binned by training deciles.

    Both inputs are pre-aggregated to value counts before any shuffle. Only one row per side and feature is broadcast.
    """
    value = F.col("value")

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    cumulative_counts = F.array(
        *[
            count_where(value <= F.get("cuts.value", cut_index))
            for cut_index in range(NUM_QUANTILES - 1)
        ]
    )
    psi_terms = F.zip_with(
        _smoothed_bin_proportions(F.slice("up_to", 1, F.size("cuts")), "play_examples"),
        _smoothed_bin_proportions(F.col("cuts.up_to"), "train_examples"),
        lambda actual, expected: (actual - expected) * F.log(actual / expected),
    )
    return (
        _value_counts(play_df, "play_date")
        .join(F.broadcast(materialize(_compute_train_bins(train_df))), _FEATURE_KEY)
        .groupBy("side", "play_date", "feature", "train_examples", "cuts")
        .agg(
            F.sum("count").alias("play_examples"),
            cumulative_counts.alias("up_to"),
            count_where(~value.between(F.col("lowest"), F.col("highest"))).alias(
                "out_of_range"
            ),
        )
        .withColumn("bins", F.size("cuts") + 1)
        .withColumn(
            "psi", F.aggregate(psi_terms, F.lit(0.0), lambda acc, term: acc + term)
        )
        .select(
            *(
                "side",
                "play_date",
                "feature",
                "train_examples",
                "play_examples",
                "bins",
                "psi",
            ),
            (F.col("psi") > PSI_DRIFT_THRESHOLD).alias("drifted"),
            "out_of_range",
        )
    )
