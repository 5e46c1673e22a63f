"""Text outputs of large logs are gzipped, and read back as the same rows."""

import gzip
import json

import pytest

from rallylab.plans import datasets, ingest
from rallylab.sources.compression import GZIP_THRESHOLD_SETTING
from rallylab.sources.training_csv import FIELDS
from tests.comparison import assert_same_rows, run_reference_sql


@pytest.fixture
def first_lines(spark, messy_logs, tmp_path):
    """Run a job for which the messy logs count as large, check its rows, and give the first line of each file."""

    def run(job) -> set[str]:
        session = spark.newSession()
        session.conf.set(GZIP_THRESHOLD_SETTING, "1000")
        assert_same_rows(
            job(session, messy_logs, str(tmp_path)).toArrow(),
            run_reference_sql(messy_logs, job.__name__),
        )
        return {
            gzip.decompress(path.read_bytes()).decode().split("\n")[0]
            for path in tmp_path.rglob("part-*")
        } - {""}

    return run


def test_datasets_from_bucketed_logs(first_lines):
    assert first_lines(datasets.collect_bucketed_training_data) == {",".join(FIELDS)}


def test_replay_screens(first_lines):
    assert {
        len(json.loads(line)["object_list"])
        for line in first_lines(ingest.export_replay_frames)
    } == {4}


def test_datasets_of_rule_labels(first_lines):
    assert first_lines(datasets.collect_rule_training_data) == {",".join(FIELDS)}


def test_datasets_of_logged_replies(first_lines):
    assert first_lines(datasets.collect_training_data) == {",".join(FIELDS)}
