"""Tests for random forests with sharded training, staged voting and feature stages in the same pipeline."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from rallylab.learning import forests, reports
from rallylab.learning.forests import Examples, ForestSettings
from rallylab.learning.voting import VotingForest
from rallylab.operators.examples import FEATURES, label_with_rule
from rallylab.plans import training
from rallylab.sources.catalog import read_table
from tests.comparison import run_reference_sql
from tests.full_vote import predict_with_all_trees
from tests.made_up import frame

SMALL_SHARD_SETTINGS = ForestSettings(trees=12, shard_examples=500)


@pytest.fixture(scope="module")
def ruled(spark, sample_logs):
    return Examples(
        label_with_rule(read_table(spark, sample_logs, "frames")).where("side = '1P'")
    )


@pytest.fixture(scope="module")
def sharded(ruled):
    return forests.fit(ruled, SMALL_SHARD_SETTINGS)


def test_shard_count_and_size_scale_together():
    sizes = (1, 4096, 4097, 32_768, 4 * 32_768, 100 * 32_768, 10**12)
    assert [ForestSettings().shards(size) for size in sizes] == [
        1,
        1,
        2,
        8,
        16,
        80,
        200,
    ]


def test_shards_contain_each_training_example_exactly_once(ruled):
    columns = [*FEATURES, "action"]
    shards = ruled.shards("1P", SMALL_SHARD_SETTINGS)
    row_counts = Counter(
        row for shard, _ in shards for row in shard.select(*columns).collect()
    )
    assert row_counts == {
        row[:-1]: row.weight
        for row in ruled.of("train").select(*columns, "weight").collect()
    }
    assert (
        len(shards) == 12
        and max(size for _, size in shards) < 1.1 * row_counts.total() / 12
    )


def test_sharded_training_outperforms_sampling_at_equal_tree_size(ruled, sharded):
    sampled_settings = replace(
        SMALL_SHARD_SETTINGS,
        max_examples=ruled.count("1P", "train") // 12,
        shard_examples=10**6,
    )
    fitted_models = sharded, forests.fit(ruled, sampled_settings)
    full_scores, sampled_scores = (
        reports.compute_validation_scores(ruled, models).first()
        for models in fitted_models
    )
    assert full_scores.validation_accuracy > sampled_scores.validation_accuracy + 0.01


def test_max_leaves_limits_tree_size_on_large_shard(ruled):
    trees = (
        forests.fit(ruled, ForestSettings(trees=2, max_leaves=20))["1P"]
        .stages[-1]
        .trees
    )
    assert all(1 < (tree.numNodes + 1) / 2 <= 20 for tree in trees)


def test_staged_vote_matches_full_vote_using_fewer_trees(ruled, sharded):
    _, assembler, forest = sharded["1P"].stages
    staged_df = forest.transform(assembler.transform(ruled.of("validation"))).drop(
        "features"
    )
    predictions = predict_with_all_trees(sharded["1P"], staged_df)
    assert len(predictions) > 1000 and all(
        row.command == command for row, command in predictions
    )
    rows_by_tree_count = Counter(row.trees_walked for row, _ in predictions)
    assert (
        rows_by_tree_count.keys() == {8, 10, 12}
        and rows_by_tree_count[8] > len(predictions) / 2
    )


def test_voting_supports_200_single_tree_shards(spark, logs):
    frames_df = read_table(
        spark,
        logs(frames=[frame(seq, ball_x=10, ball_vx=0) for seq in range(20)]),
        "frames",
    )
    feature_stage, assembler, single_tree_forest = forests.fit(
        Examples(label_with_rule(frames_df)), ForestSettings(trees=1)
    )["1P"].stages
    large_forest = VotingForest(
        [single_tree_forest.parts[0].copy() for _ in range(200)]
    )
    predictions_df = PipelineModel([feature_stage, assembler, large_forest]).transform(
        frames_df
    )
    assert (
        predictions_df.select("command", "trees_walked").collect()
        == [("MOVE_LEFT", 120)] * 20
    )


class StubSubForest:
    """Stub for a ten-tree sub-forest that reads its votes from a column and raises if evaluated on a null value."""

    getNumTrees = 10

    def __init__(self, column: str):
        self._votes = F.coalesce(column, F.raise_error(F.lit(f"{column} was asked")))

    def setRawPredictionCol(self, name: str):
        self._name = name
        return self

    def setProbabilityCol(self, _: str):
        return self

    setPredictionCol = setProbabilityCol

    def transform(self, df):
        return df.withColumn(self._name, array_to_vector(self._votes))


@pytest.mark.parametrize("generated_code", ["true", "false"])
def test_later_stages_are_not_evaluated_for_decided_rows(spark, generated_code):
    def make_votes(left: int, right: int) -> list[float]:
        return [float(left), float(right), 0.0, 0.0, 0.0]

    cases = [
        ("GAME_DRAW", None, None, None, "RESET", 0),
        ("GAME_ALIVE", make_votes(0, 10), make_votes(4, 6), None, "MOVE_RIGHT", 20),
        (
            "GAME_ALIVE",
            make_votes(0, 10),
            make_votes(5, 5),
            make_votes(9, 1),
            "MOVE_RIGHT",
            30,
        ),
        (
            "GAME_ALIVE",
            make_votes(0, 10),
            make_votes(5, 5),
            make_votes(10, 0),
            "MOVE_LEFT",
            30,
        ),
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.codegen.wholeStage", generated_code)
    schema = "status string, a array<double>, b array<double>, c array<double>, expected string, trees int"
    predictions = (
        VotingForest([*map(StubSubForest, "abc")])
        .transform(session.createDataFrame(cases, schema))
        .collect()
    )
    assert [(row.command, row.trees_walked) for row in predictions] == [
        case[-2:] for case in cases
    ]


def test_learning_curve_reports_split_sizes_and_improves_with_more_data(
    spark, sample_logs
):
    bucket_expr = "('0x' || md5('0:' || match_id)[:8])::BIGINT % 100"
    count_query = f"SELECT side, {bucket_expr} AS bucket, count(*) AS size FROM result GROUP BY side, match_id"
    match_counts = run_reference_sql(
        sample_logs, "collect_rule_training_data", count_query
    ).to_pylist()
    curve = sorted(
        training.policy_learning_curve(
            spark, sample_logs, forest=ForestSettings(trees=5)
        ).collect()
    )

    assert [row[:2] for row in curve] == [
        (side, limit) for side in ("1P", "2P") for limit in (5, 20, 80)
    ]
    for row in curve:
        sizes = [
            (match["bucket"], match["size"])
            for match in match_counts
            if match["side"] == row.side
        ]
        train_sizes = [size for bucket, size in sizes if bucket < row.bucket_limit]
        assert row[2:5] == (
            len(train_sizes),
            sum(train_sizes),
            sum(size for bucket, size in sizes if bucket >= 80),
        )
    for smallest, largest in (curve[0:3:2], curve[3:6:2]):
        assert largest.validation_accuracy > max(
            smallest.validation_accuracy, largest.majority_share
        )


def test_learning_curve_handles_empty_validation_set_and_rejects_training_on_validation_buckets(
    spark, logs
):
    data_dir = logs(frames=[frame(0), frame(1), frame(1)])
    rows = training.policy_learning_curve(
        spark, data_dir, (1, 80), ForestSettings(trees=1)
    ).collect()
    assert sorted(rows) == [(side, 80, 1, 2, 0, None, None) for side in ("1P", "2P")]
    with pytest.raises(ValueError, match="from 1 to 80"):
        training.policy_learning_curve(spark, data_dir, (81,))
