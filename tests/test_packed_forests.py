"""Tests for distributed training of array-packed forests on large datasets, and for the jobs that use them."""

from dataclasses import replace
from itertools import groupby
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from rallylab import rules
from rallylab.learning import experiments, forests, packed, trees
from rallylab.learning.forests import Examples, ForestSettings
from rallylab.operators import relational
from rallylab.operators.examples import FEATURE_INPUTS
from rallylab.plans import raw_files, training
from rallylab.sources import training_csv
from rallylab.sources.training_csv import FIELDS
from tests.made_up import (
    make_csv_line,
    frame,
    make_line_rows,
    make_reply,
    settings,
    write_tables,
)

FOREST = ForestSettings(trees=30)

# Synthetic data: the ball falls straight down on either side of the paddle, and 1P moves towards it.
LABELLED_FRAMES = [
    (
        frame(seq, match_id=match_id, ball_x=ball_x, ball_vx=0),
        "MOVE_LEFT" if ball_x < 100 else "MOVE_RIGHT",
    )
    for match_id in range(20)
    for seq, ball_x in enumerate([*range(10, 100, 10), *range(110, 200, 10)])
]
EXPECTED_REPLIES_1P = sorted(
    [(row["match_id"], row["seq"], action) for row, action in LABELLED_FRAMES]
    + [(0, 99, "RESET")]
)


@pytest.fixture(scope="module", autouse=True)
def no_forest_on_the_driver():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            RandomForestClassifier,
            "fit",
            lambda *_: pytest.fail("The driver grew a forest."),
        )
        yield


@pytest.fixture(scope="module")
def played(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("played"),
        frames=[row for row, _ in LABELLED_FRAMES]
        + [frame(99, match_id=0, status="GAME_DRAW")],
        actions=[
            make_reply(row["seq"], "1P", action, match_id=row["match_id"])
            for row, action in LABELLED_FRAMES
        ],
        training_lines=make_line_rows(
            [make_csv_line(*example) for example in LABELLED_FRAMES]
        ),
        match_settings=[settings(match_id) for match_id in range(20)],
    )


@pytest.fixture
def data(played, monkeypatch):
    """Return the synthetic dataset, with the MLlib size threshold set to zero to force packed-forest training."""
    monkeypatch.setattr(forests, "MOST_FOR_MLLIB", 0)
    return played


@pytest.fixture(scope="module")
def model_dir(spark, played, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("models"))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(forests, "MOST_FOR_MLLIB", 0)
        training.train_side_policies(spark, played, output_dir, forest=FOREST)
    return output_dir


def collect_replies(df, side: str) -> list[tuple]:
    return sorted(
        df.where(F.col("side") == side).select("match_id", "seq", "action").collect()
    )


def reference_votes(tree, features: list) -> np.ndarray:
    internal_node_counts = np.cumsum(np.array(tree.feature) >= 0)
    leaf_indices = []
    for values in features:
        node = 0
        while tree.feature[node] >= 0:
            node = 2 * internal_node_counts[node] - (
                values[tree.feature[node]]
                <= tree.threshold[internal_node_counts[node] - 1]
            )
        leaf_indices.append(node - internal_node_counts[node])
    return np.reshape(tree.shares, (-1, trees.NUM_LABELS))[leaf_indices]


def test_sharded_training_uses_all_examples_and_early_exit_vote_matches_full_vote(
    spark,
):
    # Synthetic states whose label depends on the ball position, with 10% label noise.
    random_columns = {
        name: F.pmod(F.hash("match_id", F.lit(name)), F.lit(160))
        for name in (*FEATURE_INPUTS, "noise")
    }
    label = F.expr(
        "if(noise < 16, 'NONE', if(ball_x < platform_1p_x, 'MOVE_LEFT', 'MOVE_RIGHT'))"
    )
    states_df = spark.range(100_000).toDF("match_id").withColumns(random_columns)
    examples = Examples(states_df.withColumns({"side": F.lit("1P"), "action": label}))
    _, assembler, forest = forests.fit(
        examples, ForestSettings(trees=20, max_leaves=1000)
    )["1P"].stages
    fitted_trees = sorted(forest.table.collect())

    first_tree_per_shard = fitted_trees[:14:2] + fitted_trees[14:]
    assert sum(tree.examples for tree in first_tree_per_shard) == examples.count(
        "1P", "train"
    )
    assert len(fitted_trees) == 20 and all(
        50 < tree.feature.count(-1) <= 1000 for tree in fitted_trees
    )
    predictions = forest.transform(
        assembler.transform(examples.of("validation").where("ball_y < 16"))
    ).collect()
    votes = sum(
        reference_votes(tree, [row.features.toArray() for row in predictions])
        for tree in fitted_trees
    )
    assert [row.command for row in predictions] == [
        rules.COMMANDS[label_index] for label_index in votes.argmax(1)
    ]
    assert {12, 20} <= {row.trees_walked for row in predictions} <= {12, 14, 16, 18, 20}
    assert np.mean([row.command == row.action for row in predictions]) > 0.85


def test_tree_matches_mllib_decision_tree(spark):
    rng = np.random.default_rng(0)
    values = rng.integers(40, size=(3000, 3)).astype(float)
    labels = (
        (values @ [1, 2, 0.5] + rng.normal(0, 8, 3000)).astype(int)
        // 25
        % trees.NUM_LABELS
    )
    thresholds = [trees.compute_bin_thresholds(column, 256) for column in values.T]
    tree = trees.grow_tree(
        np.stack([*map(np.searchsorted, thresholds, values.T)], 1),
        labels,
        thresholds,
        rng,
        5,
        40,
        True,
    )

    train_df = spark.createDataFrame(
        zip(map(Vectors.dense, values), labels.tolist()), ["features", "label"]
    )
    mllib_model = DecisionTreeClassifier(
        maxDepth=5, maxBins=256, minInstancesPerNode=40
    ).fit(train_df.coalesce(1))
    probabilities = trees.ballots(
        [tree[name] for name in ("feature", "threshold", "shares")], values
    )
    assert probabilities == pytest.approx(
        np.array(
            [
                row.probability.toArray()
                for row in mllib_model.transform(train_df).collect()
            ]
        )
    )
    assert len(tree["feature"]) == mllib_model.numNodes > 20
    assert tree["importance"] == pytest.approx(mllib_model.featureImportances.toArray())


def test_policy_fully_agrees_with_imitated_agent(spark, data, model_dir):
    rows = training.policy_agreement_by_agent(spark, data, model_dir).collect()
    assert rows == [("rf", "1P", "NORMAL", 360, 360, 360, 0, 1)]


def test_landing_ablation_forest_uses_its_own_feature_set(spark, data):
    rows = training.landing_feature_ablation(spark, data, FOREST).collect()
    assert sorted((row.feature_set, row.validation_accuracy) for row in rows) == [
        ("all", 1),
        ("no_landing", 1),
    ]


def test_both_sides_learn_rule_baseline(spark, data):
    rows = training.imitate_rule_baseline(spark, data, forest=FOREST).collect()
    assert [row.accuracy for row in rows] == [1] * 4 and sum(
        row.examples for row in rows
    ) == 720


def test_reloaded_pipeline_labels_raw_frames(spark, data, model_dir):
    assert (
        collect_replies(
            training.label_with_saved_model(spark, data, model_dir=model_dir), "1P"
        )
        == EXPECTED_REPLIES_1P
    )


def test_retraining_learns_actions_from_second_half(spark, data):
    old, new = sorted(
        training.retrain_and_replace_models(spark, data, forest=FOREST).collect()
    )
    assert (old.validation_accuracy, new.validation_accuracy, new.train_examples) == (
        0.5,
        1,
        2 * old.train_examples,
    )


def test_learning_curve_fits_one_forest_per_training_set(spark, data):
    rows = sorted(
        training.policy_learning_curve(spark, data, (50, 80), FOREST).collect()
    )
    assert [row.validation_accuracy for row in rows] == [1] * 4 and rows[
        0
    ].train_examples < rows[1].train_examples


def test_end_to_end_training_learns_logged_replies(spark, data):
    rows = training.train_from_match_logs(spark, data, forest=FOREST).collect()
    assert [row.accuracy for row in rows] == [1, 1] and sum(
        row.match_count for row in rows
    ) == 20


def test_confusion_matrix_is_diagonal(spark, data, model_dir):
    cells = training.policy_confusion_matrix(spark, data, model_dir).collect()
    assert (
        len(cells) == 50
        and sum(cell.examples for cell in cells if cell.label == cell.predicted) == 360
    )


def test_constant_features_have_zero_importance(spark, data, model_dir):
    importances = dict(
        training.policy_feature_importance(spark, data, model_dir)
        .select("feature", "importance")
        .collect()
    )
    assert (
        importances.pop("ball_x") + importances.pop("pred_landing_x")
        == pytest.approx(1)
        and list(importances.values()) == [0] * 6
    )


def test_trains_from_plain_csv(spark, data, tmp_path):
    (tmp_path / "1P").mkdir()
    (tmp_path / "1P" / "play.csv").write_text(
        "\n".join(
            [
                ",".join(FIELDS),
                *[make_csv_line(*example) for example in LABELLED_FRAMES],
            ]
        )
    )
    rows = sorted(
        raw_files.train_from_plain_csv(spark, str(tmp_path), forest=FOREST).collect()
    )
    assert rows[0].accuracy == 1 and sum(row.examples for row in rows) == 360


def test_spark_job_count_does_not_scale_with_shard_count(spark, data, tmp_path):
    sc, job_group = spark.sparkContext, str(tmp_path)
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        report = training.train_side_policies(
            spark, data, job_group, forest=ForestSettings(shard_examples=4)
        ).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert [row.accuracy for row in report] == [1, 1] and 0 < len(
        sc.statusTracker().getJobIdsForGroup(job_group)
    ) < 60


def test_voting_exits_early_for_confident_predictions(spark, data, model_dir):
    stages = training.policy_voting_effort(spark, data, model_dir).collect()
    assert sum(stage.examples for stage in stages) == 360 and all(
        15 < stage.trees_walked < 30 for stage in stages
    )


@pytest.fixture
def plan_of(capsys):
    def explain_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain_plan


def test_identical_leaf_probabilities_are_deduplicated_for_broadcast():
    rng = np.random.default_rng(0)
    values = rng.integers(200, size=(3000, 3))
    labels = rng.integers(3, size=3000)
    thresholds = [trees.compute_bin_thresholds(column, 256) for column in values.T]
    tree = trees.grow_tree(
        np.stack([*map(np.searchsorted, thresholds, values.T)], 1),
        labels,
        thresholds,
        rng,
        30,
        1,
        True,
    )
    arrays = [tree[name] for name in ("feature", "threshold", "shares")]
    _, (compiled_tree,) = packed._compile_forest([arrays], 3)
    assert sum(array.nbytes for array in compiled_tree) < 9 * len(tree["feature"])
    assert (
        trees.ballots(arrays, values)
        == reference_votes(SimpleNamespace(**tree), values)
    ).all()


def test_report_without_saved_model_parses_lines_once(spark, logs, data, monkeypatch):
    parse_calls = []
    original_parse = training_csv.parse_lines
    monkeypatch.setattr(
        training_csv,
        "parse_lines",
        lambda df: parse_calls.append(df) or original_parse(df),
    )
    untrained_data = logs(
        training_lines=make_line_rows(
            [make_csv_line(*example) for example in LABELLED_FRAMES]
        )
    )
    cells = training.policy_confusion_matrix(spark, untrained_data).collect()
    assert (
        len(parse_calls) == 1
        and sum(cell.examples for cell in cells if cell.label == cell.predicted) == 360
    )


def test_retraining_materializes_examples_once_for_both_models(
    spark, data, monkeypatch
):
    materialize_calls = []
    original_materialize = forests.materialize
    monkeypatch.setattr(
        forests,
        "materialize",
        lambda df: materialize_calls.append(df) or original_materialize(df),
    )
    rows = training.retrain_and_replace_models(spark, data, forest=FOREST).collect()
    assert len(materialize_calls) == 1 and sorted(
        row.validation_accuracy for row in rows
    ) == [0.5, 1]


def test_learning_curve_does_not_recompute_split(spark, data, monkeypatch):
    for module in (experiments, forests):
        monkeypatch.setattr(
            module,
            "with_split",
            lambda *_, **__: pytest.fail("The examples were split again."),
        )
    rows = training.policy_learning_curve(spark, data, (80,), FOREST).collect()
    assert [
        (row.train_examples + row.validation_examples, row.validation_accuracy)
        for row in rows
    ] == [(360, 1)] * 2


def test_end_to_end_training_limits_rows_per_task(spark, data, tmp_path, monkeypatch):
    monkeypatch.setattr(relational, "_ROWS_PER_TASK", 10)
    rows = training.train_from_match_logs(spark, data, str(tmp_path), FOREST).collect()
    assert (
        sum(row.examples for row in rows) == 360
        and len(list(tmp_path.rglob("part-*.csv"))) > 8
    )


def test_executor_compiled_trees_are_smaller_and_match_driver_compiled_forest():
    rng, forest = np.random.default_rng(0), []
    for values, depth in zip(
        [
            rng.integers(upper_bound, size=(3000, 3)) * [1, 0, upper_bound]
            for upper_bound in (60, 40, 9)
        ],
        (30, 30, 0),
    ):
        thresholds = [trees.compute_bin_thresholds(column, 256) for column in values.T]
        bins = np.stack([*map(np.searchsorted, thresholds, values.T)], 1)
        tree = trees.grow_tree(
            bins, rng.integers(3, size=3000), thresholds, rng, depth, 1, True
        )
        forest.append([tree[name] for name in ("feature", "threshold", "shares")])
    tree_batch = pa.record_batch(
        [[2, 1, 0], *map(list, zip(*forest[::-1]))],
        ["tree", "feature", "threshold", "shares"],
    )
    compiled_trees = pa.Table.from_batches(packed._compile_trees(3, [tree_batch]))
    np.testing.assert_equal(
        packed._merge_compiled_trees(compiled_trees), packed._compile_forest(forest, 3)
    )
    assert compiled_trees.nbytes < 0.65 * tree_batch.nbytes
