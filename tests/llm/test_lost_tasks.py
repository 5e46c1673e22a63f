"""Tasks that fail with partially written files or results are retried without affecting the output."""

import random

import pytest
from pyspark import TaskContext

from rallylab.llm import negatives, packing, repair, task_files, token_files, warc
from rallylab.llm.pieces import resolve_tokenizer_path
from rallylab.llm.queries import BYTE_TOKENIZER, END_ID
from tests.llm.corpora import sorted_tuples, prose, table


@pytest.fixture
def lose_first_attempts(monkeypatch):
    """Make a module's tasks fail on their first attempt, after writing a few dummy bytes to their output file."""
    original_create_file = task_files.create_file

    def create_file_and_fail_once(directory, file_number, suffix):
        name, stream = original_create_file(directory, file_number, suffix)
        if TaskContext.get().attemptNumber() == 0:
            with stream:
                stream.write(b"half written")
            raise OSError("lost on purpose")
        return name, stream

    return lambda module: monkeypatch.setattr(
        module, "create_file", create_file_and_fail_once
    )


@pytest.fixture
def lose_first_calls(monkeypatch, tmp_path):
    """Make first task attempts fail when they call a function. Each failure writes a marker file to ``tmp_path``."""

    def patch(module, name):
        original_func = getattr(module, name)

        def fail_on_first_attempt(*args):
            if (task_context := TaskContext.get()).attemptNumber() == 0:
                (tmp_path / str(task_context.taskAttemptId())).touch()
                raise OSError("lost on purpose")
            return original_func(*args)

        monkeypatch.setattr(module, name, fail_on_first_attempt)

    return patch


def packed(spark):
    lengths_df = table(
        spark, [(i, i * 37 % 90 + 1) for i in range(300)], "number int, length int"
    )
    return packing.pack_pieces(
        lengths_df, 100, packing.PackingHierarchy(group_size=100, fan_in=3)
    )


def repaired(spark):
    roles = ("user", "assistant", "user")
    turns = [
        (i % 3 // 2, i, roles[i // 3 % 3], f"Made up {i % 17}.") for i in range(60)
    ]
    conversations_df = table(
        spark, turns, "conv_id bigint, turn bigint, role string, text string"
    )
    return repair.repair(conversations_df, turns_per_part=25)


def mined(spark):
    rows = [(i, i % 3, [i % 7, i % 5, i % 4]) for i in range(80)]
    vectors_df = table(spark, rows, "vec_id bigint, label int, embedding array<bigint>")
    return negatives.mine(vectors_df, vectors_df)


@pytest.mark.parametrize(
    "run, module, name",
    [
        (packed, packing, "best_fit"),
        (repaired, repair, "repaired_turns"),
        (mined, negatives, "sweep"),
    ],
)
def test_results_are_unchanged_after_task_retries(
    spark, tmp_path, lose_first_calls, run, module, name
):
    baseline = sorted_tuples(run(spark).collect())
    lose_first_calls(module, name)
    assert sorted_tuples(run(spark).collect()) == baseline
    assert baseline and list(tmp_path.iterdir())


def test_token_files_are_unchanged_after_task_retries(
    spark, tmp_path, lose_first_attempts
):
    rng = random.Random(23)
    docs_df = table(
        spark,
        [(doc_id, prose(rng, 40)) for doc_id in range(200)],
        "doc_id bigint, text string",
    )

    def write_token_files(subdir):
        return token_files.write_tokens(
            docs_df,
            resolve_tokenizer_path(BYTE_TOKENIZER),
            f"{tmp_path}/{subdir}",
            END_ID,
        )

    baseline_df = write_token_files("undisturbed")
    lose_first_attempts(token_files)
    retried_df = write_token_files("retried")

    assert len(list(tmp_path.glob("retried/*/files/*"))) == 2 * retried_df.count() > 0
    expected, actual = (
        sorted_tuples(token_files.read_tokens(df).collect())
        for df in (baseline_df, retried_df)
    )
    assert actual == expected and len(actual) == 200


def test_archives_contain_each_record_exactly_once_after_task_retries(
    spark, tmp_path, lose_first_attempts
):
    records = [("WARC/1.1\r\nContent-Length: 3\r\n", b"%03d" % i) for i in range(200)]
    lose_first_attempts(warc)

    manifest_df = warc.write_archives(
        table(spark, records, warc.RECORD_SCHEMA).repartition(4), str(tmp_path)
    )

    assert len(list(tmp_path.glob("*/files/*"))) == 2 * manifest_df.count() == 8
    actual = warc.read_archives(manifest_df).select("head", "block", "error").collect()
    assert sorted_tuples(actual) == [(*record, None) for record in records]
