"""Performance tests that data collection and training avoid repeated or unnecessary work on large logs."""

import re

import pytest
from rallylab.operators import examples, relational
from rallylab.plans import datasets, training
from rallylab.sources import plain_csv
from tests.made_up import frame, make_reply, settings

MAX_JIT_METHOD_BYTES = 8000


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("session", ["spark", "at_scale"])
def test_rule_labels_prune_timestamp_column_and_are_split_with_or_without_settings(
    request, logs, capsys, session
):
    data_dir = logs(
        frames=[
            frame(seq, match_id=match_id)
            for match_id in (*range(20), None)
            for seq in (0, 0, 70)
        ],
        match_settings=[settings(match_id) for match_id in range(10)],
    )
    examples_df = training._build_baseline_examples(
        request.getfixturevalue(session), data_dir
    )
    assert "ts:timestamp" not in get_query_plan(examples_df, capsys)
    rows = examples.with_split(
        examples_df.select("match_id", "bucket", "split").toDF(
            "match_id", "got", "into"
        )
    ).collect()
    assert len(rows) == 84 and all(
        (row.got, row.into) == (row.bucket, row.split) for row in rows
    )


def test_plain_csv_parser_does_not_format_column_names_per_row(spark, tmp_path, capsys):
    # Synthetic recording whose second data row is missing the side's own paddle position.
    (tmp_path / "play.csv").write_text("platform_x,action\n5,NONE\n,NONE\n")
    parsed_df = plain_csv.parse_files(
        spark, {"2P": str(tmp_path)}, needed=[plain_csv.OWN_PADDLE_COLUMN]
    )
    assert "format_string" not in get_query_plan(parsed_df, capsys)
    assert set(parsed_df.select("platform_2p_x", "reason").collect()) == {
        (5, None),
        (None, "bad platform_2p_x"),
    }


@pytest.fixture
def rows_per_file(spark, logs, tmp_path, monkeypatch):
    """Return a function that runs a collection job and counts the rows in each output file.

    The input is one synthetic match of 6,400 frames, each logged twice, with a target of 500 rows per task.
    """
    monkeypatch.setattr(relational, "_ROWS_PER_TASK", 500)
    seqs = range(6400)
    data_dir = logs(
        frames=[frame(seq) for seq in seqs] * 2,
        actions=[make_reply(seq, "1P", "NONE") for seq in seqs],
    )

    def run_job(job) -> list[int]:
        job(spark, data_dir, str(tmp_path))
        return [
            len(path.read_text().splitlines()) - 1
            for path in tmp_path.rglob("part-*.csv")
        ]

    return run_job


def test_rule_labels_are_collected_in_tasks_of_bounded_size(rows_per_file):
    row_counts = rows_per_file(datasets.collect_rule_training_data)
    assert sum(row_counts) == 12_800 and max(row_counts) < 800


def test_logged_replies_are_collected_in_tasks_of_bounded_size(rows_per_file):
    row_counts = rows_per_file(datasets.collect_training_data)
    assert sum(row_counts) == 6400 and max(row_counts) < 800
