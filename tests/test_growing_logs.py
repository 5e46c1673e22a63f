"""Tests for tailing log files that are still being written. All lines, including malformed ones, are synthetic."""

import os
import random
from itertools import accumulate, pairwise

import pytest

from rallylab.plans import raw_files
from rallylab.sources.growing_files import GrowingFilesDataSource, tail_files
from rallylab.streaming.growing_logs import GrowingLogIngestor
from tests.made_up import frame, make_json_line


def line(seq: int, **overrides) -> bytes:
    return f"{make_json_line(frame(seq, **overrides))}\n".encode()


def append(path, data: bytes) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("ab") as file:
        file.write(data)


@pytest.mark.parametrize("split_bytes", [7, 1000, 1 << 20])
def test_complete_lines_are_read_exactly_once_across_arbitrary_splits(
    tmp_path, split_bytes
):
    rng = random.Random(split_bytes)
    lines = [
        ("é" * rng.choice([0, 0, 1, 5, 40])).encode() + b"\n" for _ in range(300)
    ] + [b"x" * 150_000 + b"\n"]
    content = b"".join(lines) + b"never finished"
    reader = GrowingFilesDataSource(
        {"path": tmp_path.as_uri(), "splitBytes": split_bytes}
    ).streamReader(None)
    (tmp_path / "_ignored").write_text("hidden\n")

    actual, offset = [], reader.initialOffset()
    for start, end in pairwise(
        [0, *sorted(rng.sample(range(7000), 40)), 100_000, len(content)]
    ):
        append(tmp_path / "day 1" / "log", content[start:end])
        previous_offset = offset
        offset = reader.latestOffset()
        for partition in reader.partitions(previous_offset, offset):
            actual += [
                row for batch in reader.read(partition) for row in batch.to_pylist()
            ]

    expected = zip(accumulate(map(len, lines), initial=0), lines)
    assert [
        (row["file_name"], row["byte_offset"], row["content"]) for row in actual
    ] == [("day 1/log", *offset_and_line) for offset_and_line in expected]


def test_partial_line_is_deferred_and_append_does_not_revert_correction(
    spark, tmp_path
):
    input_dir = tmp_path / "raw logs"
    ingestor = GrowingLogIngestor(spark, f"{tmp_path}/job")

    def run_stream() -> list[tuple]:
        return sorted(
            raw_files.stream_growing_logs(
                spark, str(input_dir), ingestor.path
            ).collect()
        )

    first_line = line(0, ball_x=1)
    second_line = line(1)
    append(input_dir / "old", first_line + second_line[:30])
    assert run_stream() == [("old", 1, 0, 1, 0, "current")]

    append(
        input_dir / "fix", line(0, ball_x=98) + line(0, ball_x=99) + "\né".encode()[:2]
    )
    assert [row[-1] for row in run_stream()] == [
        "superseded",
        "current",
        "invalid",
        "current",
    ]

    append(input_dir / "old", second_line[30:] + b"\xff\n")
    append(input_dir / "fix", "é\n".encode()[1:])
    os.utime(input_dir / "fix", (0, 0))
    assert run_stream()[-2:] == [
        ("old", 2, len(first_line), 1, 1, "current"),
        ("old", 3, len(first_line + second_line), None, None, "invalid"),
    ]
    assert sorted(ingestor.store.read().select("seq", "ball_x").collect()) == [
        (0, 99),
        (1, 95),
    ]
    quarantined_df = ingestor.store.quarantine.read().select(
        "file_name", "line_id", "line"
    )
    assert sorted(quarantined_df.collect()) == [
        ("fix", 3, ""),
        ("fix", 4, "é"),
        ("old", 3, "\ufffd"),
    ]
