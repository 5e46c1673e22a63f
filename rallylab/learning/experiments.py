"""Experiments that train several forests on the same examples and compare them."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rallylab.learning import forests, reports
from rallylab.learning.forests import Examples, Forests, ForestSettings
from rallylab.learning.policies import predict
from rallylab.learning.store import ModelStore
from rallylab.operators.examples import TRAIN_PERCENT, VALIDATION, with_split
from rallylab.workspace import materialize

ACCURACY_TOLERANCE = 0.01


def _fit_variants(
    examples: Examples, variants: Sequence[ForestSettings]
) -> list[Forests]:
    """Fit every variant for the sides that have both training and validation examples."""
    return forests.fit_all([(examples, settings) for settings in variants], VALIDATION)


def check_reproducibility(examples: Examples, settings: ForestSettings) -> DataFrame:
    """Train twice from scratch with the same seed, and compare both runs on the validation examples."""
    # Fit in separate calls; otherwise both runs would reuse the same shuffle of the examples.
    first_run, second_run = (_fit_variants(examples, [settings])[0] for _ in range(2))
    predictions = predict(examples.of(VALIDATION), first=first_run, second=second_run)
    outcomes = predictions.groupBy("side", "action", "first", "second").agg(
        F.sum("weight").alias("weight")
    )
    accuracy = {
        run: reports.weighted_share_where(F.col(run) == F.col("action"))
        for run in ("first", "second")
    }
    scores = outcomes.groupBy("side").agg(
        F.sum("weight").alias("validation_examples"),
        *[value.alias(f"accuracy_{run}") for run, value in accuracy.items()],
        F.abs(accuracy["first"] - accuracy["second"]).alias("spread"),
        reports.weighted_share_where(F.col("first") == F.col("second")).alias(
            "agreement"
        ),
    )
    report = reports.count_train_examples(examples).join(scores, "side")
    return report.withColumn("reproducible", F.col("spread") <= ACCURACY_TOLERANCE)


def run_landing_ablation(examples: Examples, settings: ForestSettings) -> DataFrame:
    """Train with and without the predicted landing point, and report the drop in accuracy."""
    ablated_features = tuple(
        name for name in settings.features if name != "pred_landing_x"
    )
    variants = {
        "all": settings,
        "no_landing": replace(settings, features=ablated_features),
    }
    models = _fit_variants(examples, list(variants.values()))
    accuracy = F.col("validation_accuracy")
    baseline_accuracy = F.max(F.when(F.col("feature_set") == "all", accuracy)).over(
        Window.partitionBy("side")
    )
    return reports.compare_variants(
        examples, models, [{"feature_set": name} for name in variants]
    ).select(
        *(
            "side",
            "feature_set",
            "train_examples",
            "validation_examples",
            "majority_share",
            "validation_accuracy",
        ),
        (baseline_accuracy - accuracy).alias("accuracy_loss"),
    )


def tune_hyperparameters(
    examples: Examples,
    settings: ForestSettings,
    tree_counts: Sequence[int],
    depths: Sequence[int],
) -> tuple[DataFrame, Forests]:
    """Run a grid search over tree count and depth.

    Return the scores and, per side, the smallest forest within ``ACCURACY_TOLERANCE`` of the best accuracy.
    """
    param_grid = [
        {"trees": trees, "max_depth": depth}
        for trees, depth in sorted(product(tree_counts, depths), reverse=True)
    ]
    models = _fit_variants(
        examples, [replace(settings, **params) for params in param_grid]
    )
    side_window = Window.partitionBy("side")
    accuracy = F.col("validation_accuracy")
    report = materialize(
        reports.compare_variants(examples, models, param_grid)
        .withColumn(
            "close",
            F.round(F.max(accuracy).over(side_window) - accuracy, 12)
            <= ACCURACY_TOLERANCE,
        )
        .withColumn(
            "chosen",
            F.row_number().over(
                side_window.orderBy(F.desc("close"), "trees", "max_depth")
            )
            == 1,
        )
        .select(
            "side",
            "trees",
            "max_depth",
            "train_examples",
            "validation_examples",
            "validation_accuracy",
            "chosen",
        )
    )
    selected_models = {
        row.side: models[
            param_grid.index({"trees": row.trees, "max_depth": row.max_depth})
        ][row.side]
        for row in report.where("chosen").collect()
    }
    return report, selected_models


def compute_learning_curve(
    labelled_df: DataFrame, settings: ForestSettings, bucket_limits: Sequence[int]
) -> DataFrame:
    """Train on the matches whose bucket is below each limit, and score all forests on the same validation examples.

    The input is split by match unless it already has ``bucket`` and ``split`` columns.
    """
    limits = sorted(set(bucket_limits))
    if not limits or limits[0] < 1 or limits[-1] > TRAIN_PERCENT:
        raise ValueError(
            f"Bucket limits must be from 1 to {TRAIN_PERCENT}, or validation matches would be trained on."
        )
    first_limit = F.coalesce(
        *[F.when(F.col("bucket") < limit, limit) for limit in limits]
    )
    split_df = (
        labelled_df
        if {"bucket", "split"} <= set(labelled_df.columns)
        else with_split(labelled_df)
    )
    frames = materialize(split_df.withColumn("first_limit", first_limit).drop("bucket"))
    examples = Examples(frames, "first_limit", split_by=())
    models = forests.fit_all(
        [(examples.where(F.col("first_limit") <= limit), settings) for limit in limits]
    )

    train_sizes = (
        frames.groupBy("side", "first_limit")
        .agg(
            F.count_distinct("match_id").alias("matches"),
            F.count("*").alias("examples"),
        )
        .withColumn("bucket_limit", F.explode(F.lit(limits)))
        .where(F.col("first_limit") <= F.col("bucket_limit"))
        .groupBy("side", "bucket_limit")
        .agg(
            F.sum("matches").alias("train_matches"),
            F.sum("examples").alias("train_examples"),
        )
    )
    scores = reports.compute_variant_scores(
        examples, models, [{"bucket_limit": limit} for limit in limits]
    )
    curve = train_sizes.join(scores, ["side", "bucket_limit"], "left")
    return curve.fillna({"validation_examples": 0})


def retrain(
    labelled_df: DataFrame, store: ModelStore, settings: ForestSettings
) -> DataFrame:
    """Train on the first half of the collection period, retrain on the full period, and score both generations.

    Each generation is saved to ``store``, replacing the previous one, and is then reloaded for scoring.
    """
    labelled_df = materialize(labelled_df)
    ts_micros = F.unix_micros("ts")
    min_ts, max_ts = labelled_df.agg(F.min(ts_micros), F.max(ts_micros)).first()
    cutoff_ts = None if min_ts is None else (min_ts + max_ts) // 2
    all_examples = Examples(
        labelled_df.withColumn("early", ts_micros <= cutoff_ts), "early"
    )
    generations = {1: all_examples.where(F.col("early")), 2: all_examples}

    score_dfs = []
    for generation, examples in generations.items():
        store.save(forests.fit(examples, settings))
        scores = reports.count_train_examples(examples).join(
            reports.compute_validation_scores(all_examples, store.load_forests()),
            "side",
            "left",
        )
        score_dfs.append(
            scores.select(
                "side",
                F.lit(generation).alias("generation"),
                "train_examples",
                F.coalesce("validation_examples", F.lit(0)).alias(
                    "validation_examples"
                ),
                "validation_accuracy",
                F.lit(generation == max(generations)).alias("active"),
            )
        )
    return score_dfs[0].union(score_dfs[1])
