"""Tests for bucketed log tables, which can be joined without a shuffle."""

import os
import re

import pytest
from pyspark.sql import functions as F

from rallylab.operators import examples, replies
from rallylab.plans import datasets
from rallylab.sources.buckets import LOG_TABLES, BucketedLogs, _suitable_count
from tests import made_up
from tests.comparison import assert_same_rows, run_reference_sql


@pytest.fixture(scope="module")
def store_dir(spark, messy_tables, tmp_path_factory):
    """Build a store from two overlapping batches, then drop its catalog entries to simulate a new application."""
    store_path = str(tmp_path_factory.mktemp("store") / "it's bucketed")
    for row_slice, num_buckets in ((slice(None, None, 2), 16), (slice(1, None), 4)):
        batch = {name: messy_tables[name][row_slice] for name in LOG_TABLES}
        datasets.bucket_logs(
            spark,
            made_up.write_tables(tmp_path_factory.mktemp("logs"), **batch),
            store_path,
            num_buckets,
        )
    for table in spark.catalog.listTables(pattern="rallylab_*"):
        spark.sql(f"DROP TABLE {table.name}")
    return store_path


def test_reopened_store_returns_training_data_from_all_batches(
    spark, store_dir, messy_logs
):
    training_df = datasets.collect_bucketed_training_data(
        spark, "unused", store_dir=store_dir
    )
    assert_same_rows(
        training_df.toArrow(), run_reference_sql(messy_logs, "collect_training_data")
    )
    assert BucketedLogs(spark, store_dir).buckets == 16


@pytest.mark.parametrize("session", ["spark", "at_scale"])
def test_bucketed_join_avoids_shuffle(request, store_dir, capsys, session):
    frames_df, actions_df, key_presses_df = map(
        BucketedLogs(request.getfixturevalue(session), store_dir).read, LOG_TABLES
    )
    examples.label_with_replies(
        frames_df, actions_df, replies.key_presses_to_replies(key_presses_df)
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        plan.count("Bucketed: true") == 3 and "Join" in plan and "Exchange" not in plan
    )


def test_skewed_match_is_distributed_across_buckets(spark, store_dir):
    skewed_match_df = (
        BucketedLogs(spark, store_dir).read("frames").where("match_id = 0")
    )
    bucket_id = F.regexp_extract("_metadata.file_name", r"_(\d+)\.", 1)
    bucket_sizes = [
        row["count"] for row in skewed_match_df.groupBy(bucket_id).count().collect()
    ]
    assert len(bucket_sizes) > 12 and max(bucket_sizes) < sum(bucket_sizes) / 5


@pytest.fixture
def outgrown_dir(spark, messy_logs, tmp_path):
    """Build a store with too few buckets and load the same logs into it twice."""
    for _ in range(2):
        datasets.bucket_logs(spark, messy_logs, str(tmp_path), 3)
    return str(tmp_path)


def test_compaction_splits_each_bucket_in_one_task_and_deduplicates(
    at_scale, outgrown_dir, messy_logs
):
    original_store = BucketedLogs(at_scale, outgrown_dir)
    row_counts_df = datasets.compact_bucketed_logs(at_scale, "unused", outgrown_dir, 12)
    doubled_counts_query = (
        "SELECT * REPLACE (2 * rows_before AS rows_before) FROM result"
    )
    assert_same_rows(
        row_counts_df.toArrow(),
        run_reference_sql(messy_logs, "compact_bucketed_logs", doubled_counts_query),
    )

    compacted_store = BucketedLogs(at_scale, outgrown_dir)
    task_bucket_pairs = [
        re.search(r"part-(\d+)-.*_(\d+)\.", path).groups()
        for path in compacted_store.read("frames").inputFiles()
    ]
    assert sorted((int(bucket), int(task)) for task, bucket in task_bucket_pairs) == [
        (index, index % 3) for index in range(12)
    ]
    assert (
        original_store.read("frames").distinct().count()
        == compacted_store.read("frames").count()
    )

    datasets.bucket_logs(at_scale, messy_logs, outgrown_dir)
    assert len(compacted_store.read("frames").inputFiles()) == 24
    training_df = datasets.collect_bucketed_training_data(
        at_scale, "unused", store_dir=outgrown_dir
    )
    assert_same_rows(
        training_df.toArrow(), run_reference_sql(messy_logs, "collect_training_data")
    )


def test_interrupted_or_rejected_compaction_leaves_store_unchanged(
    spark, outgrown_dir, monkeypatch
):
    store = BucketedLogs(spark, outgrown_dir)
    original_copy = BucketedLogs._copy

    def fail_on_actions_table(self, target, name):
        if name == "actions":
            raise InterruptedError
        original_copy(self, target, name)

    with pytest.raises(ValueError, match="multiple of 3"):
        store.compact(4)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BucketedLogs, "_copy", fail_on_actions_table)
        store.compact(6)
    assert BucketedLogs(spark, outgrown_dir).buckets == 3

    monkeypatch.setattr("rallylab.sources.buckets._suitable_count", lambda *dfs: 16)
    assert store.compact().buckets == 15


def test_relative_store_path_resolves_like_other_outputs(spark, logs, tmp_path):
    datasets.bucket_logs(
        spark, logs(frames=[made_up.frame(0)]), os.path.relpath(tmp_path)
    )
    assert len(list(tmp_path.glob("frames/*.parquet"))) == 1


def test_missing_store_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no bucketed logs"):
        datasets.collect_bucketed_training_data(
            spark, "unused", store_dir=str(tmp_path)
        )


def test_bucket_count_scales_with_row_count_regardless_of_compression(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    spark.range(3_000_000).select(F.lit(1).alias("match_id")).write.parquet(
        f"{tmp_path}/log"
    )
    assert _suitable_count(spark.read.parquet(f"{tmp_path}/log")) == 4
