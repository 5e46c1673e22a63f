"""Evaluation metrics and feature importance reports for policies."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rallylab import rules
from rallylab.learning.forests import Examples, Forests
from rallylab.learning.policies import all_packed, get_feature_transformer, predict
from rallylab.operators.evaluation import build_confusion_matrix
from rallylab.operators.examples import FEATURES, TRAIN, VALIDATION
from rallylab.workspace import materialize

_VALIDATION_COLUMN_NAMES = {
    "examples": "validation_examples",
    "accuracy": "validation_accuracy",
}


def sum_weight_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("weight")).otherwise(0))


def weighted_share_where(condition: Column) -> Column:
    return sum_weight_where(condition) / F.sum("weight")


def _predict_modeled_sides(
    df: DataFrame, forests: Forests, *drop_cols: str
) -> DataFrame:
    return predict(
        df.where(F.col("side").isin(*forests)), *drop_cols, predicted=forests
    )


def accuracy(df: DataFrame, forests: Forests, *group_cols: str) -> DataFrame:
    """Return the weighted example count, majority-class share and accuracy for each group."""
    return _aggregate_scores(
        _predict_modeled_sides(df, forests, *set(FEATURES) - set(group_cols)),
        *group_cols,
    )


def _aggregate_scores(predictions_df: DataFrame, *group_cols: str) -> DataFrame:
    grouped_by_label = predictions_df.groupBy(*group_cols, "action")
    label_counts_df = grouped_by_label.agg(
        F.sum("weight").alias("weight"),
        sum_weight_where(F.col("predicted") == F.col("action")).alias("right"),
    )
    return label_counts_df.groupBy(*group_cols).agg(
        F.sum("weight").alias("examples"),
        (F.max("weight") / F.sum("weight")).alias("majority_share"),
        (F.sum("right") / F.sum("weight")).alias("accuracy"),
    )


def count_train_examples(examples: Examples) -> DataFrame:
    return (
        examples.of(TRAIN).groupBy("side").agg(F.sum("weight").alias("train_examples"))
    )


def compute_validation_scores(examples: Examples, forests: Forests) -> DataFrame:
    """Return ``validation_examples``, ``majority_share`` and ``validation_accuracy`` for each side."""
    return accuracy(examples.of(VALIDATION), forests, "side").withColumnsRenamed(
        _VALIDATION_COLUMN_NAMES
    )


def compute_variant_scores(
    examples: Examples, variants: Sequence[Forests], labels: Sequence[dict]
) -> DataFrame:
    """Return :func:`compute_validation_scores` for several policies, each tagged with its constant ``labels`` columns.

    All packed policies share a single shuffle and sort of the examples. Every other policy needs its own tasks.
    """
    packed_indices = [i for i, forests in enumerate(variants) if all_packed(forests)]
    passes = [
        packed_indices,
        *[[i] for i in range(len(variants)) if i not in packed_indices],
    ]

    def predict_variants(indices: list[int]) -> DataFrame:
        forests_by_col = {f"predicted{i}": variants[i] for i in indices}
        exploded = F.explode(
            F.map_from_arrays(F.lit(indices), F.array(*forests_by_col))
        ).alias("variant", "predicted")
        return predict(examples.of(VALIDATION), *FEATURES, **forests_by_col).select(
            "side", "action", "weight", exploded
        )

    predictions_df = reduce(
        DataFrame.union, map(predict_variants, filter(None, passes))
    ).where(F.isnotnull("predicted"))
    label_cols = {
        name: F.lit([label[name] for label in labels])[F.col("variant")]
        for name in labels[0]
    }
    return (
        _aggregate_scores(predictions_df, "side", "variant")
        .withColumnsRenamed(_VALIDATION_COLUMN_NAMES)
        .withColumns(label_cols)
        .drop("variant")
    )


def compare_variants(
    examples: Examples, variants: Sequence[Forests], labels: Sequence[dict]
) -> DataFrame:
    """Join :func:`compute_variant_scores` with the training example counts."""
    return compute_variant_scores(examples, variants, labels).join(
        count_train_examples(examples), "side"
    )


def compute_confusion_matrix(examples: Examples, forests: Forests) -> DataFrame:
    """Return the full confusion matrix for each side and split."""
    predictions_df = _predict_modeled_sides(
        examples.rows, forests, *FEATURES
    ).withColumnRenamed("action", "label")
    return build_confusion_matrix(
        predictions_df, ["side", "split"], "label", "predicted", F.col("weight")
    ).drop("accuracy")


def compute_feature_importance(examples: Examples, forests: Forests) -> DataFrame:
    """Return the training value range, normalized impurity decrease and importance rank for each side and feature."""
    importances = F.lit(None).cast("array<double>")
    for side, model in forests.items():
        _, assembler, forest = model.stages
        by_feature = dict(zip(assembler.getInputCols(), forest.importances()))
        importances = F.when(
            F.col("side") == side,
            F.lit([by_feature.get(name, 0.0) for name in FEATURES]),
        ).otherwise(importances)
    ranges = [
        F.struct(
            F.lit(name).alias("feature"),
            F.min(name).cast("double").alias("min_value"),
            F.max(name).cast("double").alias("max_value"),
        )
        for name in FEATURES
    ]
    rank_window = Window.partitionBy("side").orderBy(F.desc("importance"), "index")
    return (
        examples.of(TRAIN)
        .where(F.col("side").isin(*forests))
        .groupBy("side")
        .agg(F.array(*ranges).alias("ranges"))
        .select("side", F.posexplode("ranges").alias("index", "range"))
        .withColumn("importance", F.get(importances, F.col("index")))
        .select(
            "side",
            "range.*",
            "importance",
            F.row_number().over(rank_window).alias("place"),
        )
    )


def compute_early_exit_stats(examples: Examples, forests: Forests) -> DataFrame:
    """Return the example count, share and accuracy by side, split and number of trees evaluated before exiting."""
    predictions_df = _predict_modeled_sides(
        examples.rows, forests, *FEATURES
    ).withColumnRenamed("predicted_trees", "trees_walked")
    stats_df = predictions_df.groupBy("side", "split", "trees_walked").agg(
        F.sum("weight").alias("examples"),
        weighted_share_where(F.col("predicted") == F.col("action")).alias("accuracy"),
    )
    return stats_df.withColumn(
        "share",
        F.col("examples") / F.sum("examples").over(Window.partitionBy("side", "split")),
    )


def compute_agreement(
    labeled_df: DataFrame, forests: Forests, *group_cols: str
) -> DataFrame:
    """Return, for each group, how often the policies match the logged command or predict the opposite move."""
    logged = F.col("action")
    predicted = F.col("predicted")
    is_logged_move = logged.isin(*rules.MOVES)
    examples_df = get_feature_transformer(forests).transform(labeled_df)
    weighted_df = examples_df.groupBy(
        *dict.fromkeys([*group_cols, "side"]), *FEATURES, "action"
    ).agg(F.count("*").alias("weight"))
    predictions_df = predict(materialize(weighted_df), predicted=forests)
    pair_counts_df = predictions_df.groupBy(*group_cols, "action", "predicted").agg(
        F.sum("weight").alias("weight")
    )
    return pair_counts_df.groupBy(*group_cols).agg(
        F.sum("weight").alias("examples"),
        sum_weight_where(is_logged_move).alias("logged_moves"),
        sum_weight_where(predicted == logged).alias("agreed"),
        sum_weight_where(
            is_logged_move & predicted.isin(*rules.MOVES) & (predicted != logged)
        ).alias("opposed"),
        weighted_share_where(predicted == logged).alias("agreement"),
    )
