"""Tests for raw log ingestion: validation and quarantine, file inputs, reruns and restarts."""

import json
import os
from datetime import datetime
from pathlib import Path

import pytest

from rallylab.plans import datasets, ingest, matches
from rallylab.sources import files, json_lines
from rallylab.sources.results import ResultStore
from rallylab.sources.scenes import SceneStore
from rallylab.sources.tables import VersionedFolder, read_published
from rallylab.sources.training_csv import FIELDS
from tests.comparison import assert_same_rows, run_reference_sql
from tests.made_up import (
    timestamp_at,
    make_csv_line,
    make_document,
    frame,
    make_json_line,
    make_line_rows,
    make_reply,
    make_scene,
    settings,
)
from tests.stops import stopped_at_commit


def list_written_files(spark, path: str, pattern: str) -> list[Path]:
    return sorted(
        Path(VersionedFolder(spark, path).latest_path().removeprefix("file:")).glob(
            pattern
        )
    )


def test_invalid_json_lines_are_quarantined_with_a_reason(spark, logs, tmp_path):
    # The malformed records are synthetic.
    row = frame(0)
    expected_reasons = {
        "": "not one JSON object",
        "null": "not one JSON object",
        f"[{make_json_line(row)}]": "not one JSON object",
        make_json_line(row)[:-1]: "not one JSON object",
        make_json_line(row) * 2: "not one JSON object",
        make_json_line(row) + "}": "not one JSON object",
        make_json_line(row).replace('"', "'"): "not one JSON object",
        make_json_line(row, **{"1P": make_scene(row), "2P": make_scene(row)})[
            :-30
        ]: "not one JSON object",
        make_json_line(row, match_id="1"): "bad match_id",
        make_json_line(row, seq=2**63): "bad seq",
        make_json_line(row, frame=2**31): "bad frame",
        make_json_line(row, frame=1.5): "bad frame",
        make_json_line(row).replace('"frame"', '"Frame"'): "bad frame",
        make_json_line(row, **{"1P": {}, "2P": make_scene(row)}): "bad frame",
        make_json_line(
            row, **{"1P": make_scene(row) | {"frame": "n/a"}, "2P": make_scene(row)}
        ): "bad frame",
        make_json_line(row, ball_served="true"): "bad ball_served",
        make_json_line(row, status="game_alive"): "bad status",
        make_json_line(row, serving_side=None): "bad serving_side",
        make_json_line(row, ball=[1, 2, 3]): "bad ball",
        make_json_line(row, ball=[1, "x", 2]): "bad ball",
        make_json_line(row, ball=["1", "2"]): "bad ball",
        make_json_line(row, ball_speed=[1, None]): "bad ball_speed",
    }
    assert (
        ingest.ingest_scene_logs(
            spark,
            logs(scene_lines=make_line_rows(list(expected_reasons))),
            str(tmp_path),
        ).count()
        == 0
    )
    assert {
        row.line: row.reason
        for row in SceneStore(spark, str(tmp_path)).quarantine.read().collect()
    } == expected_reasons


def test_non_critical_errors_in_json_lines_are_tolerated(spark, logs):
    cases = [
        (
            {"ts": "2025-03-04T05:29:55+05:30", "debug": {"any": ["thing"]}},
            (timestamp_at(0), 0, 95),
        ),
        ({"ts": "2025-03-03T23:59:55"}, (None, 0, 95)),
        ({"ts": "2025-02-30T00:00:00Z"}, (None, 0, 95)),
        ({"ts": 17, "blocker": [1, 2, 3]}, (None, None, 95)),
        ({"ts": None, "blocker": [1, "x"]}, (None, None, 95)),
        ({"ts": None, "blocker": [{"x": 1}, 2]}, (None, None, 95)),
        ({"ts": None, "blocker": "none", "1P": None}, (None, None, 95)),
        (
            {"ts": None, "1P": "absent", "2P": make_scene(frame(0, ball_x=2))},
            (None, 0, 2),
        ),
        (
            {
                "ts": None,
                "1P": [],
                "2P": make_scene(frame(0, ball_x=2)) | {"blocker": 7},
            },
            (None, None, 2),
        ),
        (
            {
                "ts": None,
                "frame": "x",
                "2P": {"ball": "x"},
                "1P": make_scene(frame(0, ball_x=1)),
            },
            (None, 0, 1),
        ),
    ]
    data_dir = logs(
        scene_lines=make_line_rows(
            [
                make_json_line(frame(seq), **overrides)
                for seq, (overrides, _) in enumerate(cases)
            ]
        )
    )
    rows = (
        ingest.ingest_scene_logs(spark, data_dir)
        .orderBy("seq")
        .select("ts", "blocker_x", "ball_x")
        .toArrow()
        .to_pylist()
    )
    assert [tuple(row.values()) for row in rows] == [expected for _, expected in cases]


def test_validation_of_truncated_lines_and_mistyped_fields_matches_reference_sql(
    spark, logs
):
    # The malformed records are synthetic.
    valid_scene = make_scene(frame(0))
    bad_values = [
        None,
        "",
        "7",
        1.5,
        2**31,
        2**70,
        True,
        {},
        {"ball": [1, 2]},
        [],
        [1],
        [1, 2],
        ["x", 1],
        [1, "x", 2],
    ]
    bad_values += [
        [[1], 2],
        [1, [2]],
        [1, {"frame": 3}],
        [1, 2**31],
        [1.0, 2],
        [True, False],
    ]
    cases = []
    for value in bad_values:
        cases += [{field: value} for field in ("match_id", "ts", "1P", "2P")]
        for field in valid_scene:
            bad_scene = valid_scene | {field: value}
            cases += [
                bad_scene,
                {"1P": bad_scene, "2P": valid_scene},
                {"2P": bad_scene, "1P": valid_scene},
                {field: value, "1P": valid_scene},
            ]
            cases.append({"1P": dict(reversed(bad_scene.items()))})
    lines = [
        make_json_line(frame(seq), **overrides) for seq, overrides in enumerate(cases)
    ]
    full_line = make_json_line(frame(-1), **{"1P": valid_scene, "2P": valid_scene})
    data_dir = logs(
        scene_lines=make_line_rows(
            lines + [full_line[:end] for end in range(len(full_line))]
        )
    )
    assert_same_rows(
        ingest.ingest_scene_logs(spark, data_dir).toArrow(),
        run_reference_sql(data_dir, "ingest_scene_logs"),
    )


def test_jsonl_directory_load_keeps_latest_record_per_key(spark, tmp_path):
    rows_by_file = {
        "b.jsonl": [(0, 1), (1, 1), (1, 2), (2, 1)],
        "sub/a.jsonl": [(2, 3)],
    }
    for mtime_offset, (name, rows) in enumerate(rows_by_file.items()):
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(
            "\n".join(make_json_line(frame(seq, ball_x=x)) for seq, x in rows)
            + "\nnoise\n"
        )
        os.utime(path, (1000 + mtime_offset, 1000 + mtime_offset))
    for _ in range(2):
        loaded_df = ingest.ingest_scene_logs(
            spark, "unused", f"{tmp_path}/out", jsonl_dir=f"{tmp_path}/in"
        )
        assert sorted(
            map(tuple, loaded_df.select("seq", "ball_x", "line_id").collect())
        ) == [(0, 1, 0), (1, 2, 2), (2, 3, 0)]
        assert SceneStore(spark, f"{tmp_path}/out").quarantine.read().count() == 2


@pytest.mark.parametrize("second_folder", ["one", "two"])
def test_incremental_load_upserts_frames_and_retains_quarantined_lines(
    spark, tmp_path, second_folder
):
    def write_log_file(folder: str, name: str, mtime: int, lines: list[str]) -> Path:
        path = tmp_path / folder / name
        path.parent.mkdir(exist_ok=True)
        path.write_text("\n".join(lines))
        os.utime(path, (mtime, mtime))
        return path

    def load(folder: str) -> list[int]:
        loaded_df = ingest.ingest_scene_logs(
            spark, "unused", f"{tmp_path}/out", jsonl_dir=f"{tmp_path}/{folder}"
        )
        return [row.ball_x for row in loaded_df.orderBy("seq").collect()]

    old_file = write_log_file(
        "one",
        "b.jsonl",
        1000,
        ["old noise", make_json_line(frame(0)), make_json_line(frame(1, ball_x=1))],
    )
    assert load("one") == [95, 1]
    if second_folder == "one":
        old_file.unlink()
    write_log_file(
        second_folder,
        "a.jsonl",
        2000,
        ["new noise", make_json_line(frame(1, ball_x=99))],
    )
    assert load(second_folder) == load("one") == [95, 99]
    quarantined_rows = SceneStore(spark, f"{tmp_path}/out").quarantine.read().collect()
    assert sorted(row.line for row in quarantined_rows) == ["new noise", "old noise"]


def test_appending_to_old_file_does_not_revert_correction(spark, tmp_path):
    def append_and_load(name: str, mtime: int, row: dict) -> list[int]:
        with (tmp_path / "logs" / name).open("a") as file:
            print(make_json_line(row), file=file)
        os.utime(file.name, (mtime, mtime))
        loaded_df = ingest.ingest_scene_logs(
            spark, "unused", f"{tmp_path}/out", jsonl_dir=f"{tmp_path}/logs"
        )
        return [row.ball_x for row in loaded_df.orderBy("seq").collect()]

    (tmp_path / "logs").mkdir()
    assert append_and_load("old.jsonl", 1000, frame(0, ball_x=1)) == [1]
    assert append_and_load("fix.jsonl", 2000, frame(0, ball_x=99)) == [99]
    assert append_and_load("old.jsonl", 3000, frame(1)) == [99, 95]
    assert append_and_load("old.jsonl", 4000, frame(0, ball_x=1)) == [1, 95]


def test_replays_and_results_from_json_files_match_table_input(
    spark, messy_tables, messy_logs, tmp_path
):
    # The malformed records are synthetic.
    expected_reasons = {
        '{"match_id": 1': "not one JSON object",
        '{"match_id": "x"}': "a field of the wrong type",
    }
    for name in ("replays", "result_docs"):
        records = [
            json.dumps(row, default=datetime.isoformat) for row in messy_tables[name]
        ]
        (tmp_path / name).mkdir()
        (tmp_path / name / "day.jsonl").write_text(
            "\n".join([*records, "", *expected_reasons, '{"doc_id": 1}'])
        )
    out_dir, replays_dir, documents_dir = (
        f"{tmp_path}/{name}" for name in ("out", "replays", "result_docs")
    )

    for name, input_dirs in {
        "ingest_replays": [replays_dir],
        "ingest_result_documents": [documents_dir],
        "certify_hosted_results": [replays_dir, documents_dir],
    }.items():
        assert_same_rows(
            getattr(ingest, name)(spark, messy_logs, out_dir, *input_dirs).toArrow(),
            run_reference_sql(messy_logs, name),
        )
    quarantined_rows = json_lines.quarantine(spark, out_dir).read().collect()
    expected = [*expected_reasons.items(), ('{"doc_id": 1}', "no match_id")]
    assert sorted((row.line, row.reason) for row in quarantined_rows) == sorted(
        expected * 2
    )


def test_corrected_match_moves_from_held_back_to_certified(spark, logs, tmp_path):
    wrong_score_doc = make_document(1, 7, 2, 0)
    corrected_doc = make_document(2, 7, 3, 0)
    for documents, expected in (
        ([wrong_score_doc], [0, 1]),
        ([wrong_score_doc, corrected_doc], [1, 0]),
    ):
        ingest.certify_hosted_results(
            spark,
            logs(result_docs=documents, match_settings=[settings(7)]),
            str(tmp_path),
        )
        version_path = VersionedFolder(spark, f"{tmp_path}/verdicts").latest_path()
        assert [
            spark.read.parquet(f"{version_path}/{name}").count()
            for name in ("certified", "held_back")
        ] == expected


def test_line_order_is_preserved_across_input_splits(spark, tmp_path):
    (tmp_path / "long.txt").write_text("".join(f"{number}\n" for number in range(2000)))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    rows = files.read_lines(session, str(tmp_path)).collect()
    assert sorted((row.line_id, int(row.line)) for row in rows) == [
        (number, number) for number in range(2000)
    ]


def test_csv_load_partitions_by_side_and_quarantines_invalid_lines(spark, tmp_path):
    # The malformed records are synthetic.
    row, header = frame(0), ",".join(FIELDS)
    expected_reasons = {
        make_csv_line(row) + ",": "wrong number of fields",
        " ": "wrong number of fields",
        make_csv_line(row, seq="+1"): "bad seq",
        make_csv_line(row, frame=2**31): "bad frame",
        make_csv_line(row, status=""): "bad status",
        make_csv_line(row, ball_x=" 5"): "bad ball_x",
        make_csv_line(row, ball_y="５"): "bad ball_y",
        make_csv_line(row, ball_served="yes"): "bad ball_served",
        make_csv_line(row, blocker_x="1.0"): "bad blocker_x",
    }
    tolerated_line = make_csv_line(
        row, '"RESET', ts="noon", ball_served="TRUE", blocker_x=""
    )
    (tmp_path / "1.csv").write_text(
        "\n".join(
            [header, make_csv_line(row, "MOVE_LEFT"), "", header, *expected_reasons]
        )
    )
    (tmp_path / "2.csv").write_text(
        "\r\n".join([header, tolerated_line, tolerated_line])
    )

    loaded_df = datasets.load_training_csv(
        spark, "unused", f"{tmp_path}/out", f"{tmp_path}/1.csv", f"{tmp_path}/2.csv"
    )
    rows = loaded_df.collect()
    assert len({row.line_id for row in rows}) == 3
    assert (
        sorted((row.side, row.action, row.blocker_x) for row in rows)
        == [("1P", "MOVE_LEFT", 0)] + [("2P", "NONE", None)] * 2
    )
    quarantined_rows = read_published(spark, f"{tmp_path}/out/quarantine").collect()
    assert {row.line: row.reason for row in quarantined_rows} == expected_reasons
    assert all(row.file_name.endswith("1.csv") for row in quarantined_rows)
    assert [
        path.name
        for path in list_written_files(spark, f"{tmp_path}/out/examples", "side=*")
    ] == ["side=1P", "side=2P"]


def test_rerun_overwrites_both_training_datasets(spark, logs, tmp_path):
    both_sides_dir = logs(
        frames=[frame(1)],
        actions=[make_reply(1, "1P", "MOVE_LEFT"), make_reply(1, "2P", "RESET")],
    )
    assert (
        datasets.collect_training_data(spark, both_sides_dir, str(tmp_path)).count()
        == 2
    )
    (csv_file,) = list_written_files(spark, f"{tmp_path}/datasets", "side=2P/*.csv")
    assert csv_file.read_text().splitlines() == [
        ",".join(FIELDS),
        make_csv_line(frame(1), ball_served="true"),
    ]

    one_side_dir = logs(frames=[frame(2)], actions=[make_reply(2, "1P", "NONE")])
    assert [
        (row.seq, row.side)
        for row in datasets.collect_training_data(
            spark, one_side_dir, str(tmp_path)
        ).collect()
    ] == [(2, "1P")]


def test_corrected_document_upserts_both_rows_and_invalid_one_is_quarantined(
    spark, logs, tmp_path
):
    initial_dir = logs(result_docs=[make_document(1, 7, 3, 0)])
    updates_dir = logs(
        result_docs=[
            make_document(2, 7, 1, 3),
            make_document(3, 7, 3, 3, status="FAIL"),
        ]
    )
    for data_dir in (initial_dir, updates_dir, updates_dir, initial_dir):
        results_df = ingest.ingest_result_documents(spark, data_dir, str(tmp_path))
    assert sorted(
        (row.side, row.doc_id, row.score) for row in results_df.collect()
    ) == [("1P", 2, 1), ("2P", 2, 3)]
    assert [
        (row.doc_id, row.reason)
        for row in ResultStore(spark, str(tmp_path)).quarantine.read().collect()
    ] == [(3, "not finished")]


def test_published_documents_and_screens_match_game_schema(spark, logs, tmp_path):
    data_dir = logs(
        frames=[frame(52, status="GAME_2P_WIN", ball_vy=-7)],
        match_settings=[settings(game_over_score=1)],
    )

    def read_records(name: str) -> list[dict]:
        paths = list_written_files(spark, f"{tmp_path}/{name}", "*.json")
        return [
            json.loads(line) for path in paths for line in path.read_text().splitlines()
        ]

    for _ in range(2):
        matches.score_matches(spark, data_dir, str(tmp_path))
    expected = make_document(0, 1, 0, 1)
    assert read_records("documents") == [
        {
            name: expected[name]
            for name in ("match_id", "frame_used", "status", "attachment")
        }
    ]

    ingest.export_replay_frames(spark, data_dir, str(tmp_path))
    (screen,) = read_records("screens")
    assert screen["object_list"][:2] == [
        {"image_id": "ball", "x": 495, "y": 250, "width": 10, "height": 10},
        {"image_id": "board_1p", "x": 480, "y": 420, "width": 40, "height": 10},
    ]
    assert [text["content"] for text in screen["foreground"]] == [
        "1P: 0",
        "2P: 1",
        "Speed: (7, -7)",
        "Speed: (7, -7)",
    ]


@pytest.mark.parametrize(
    ("name", "commit"), [("merge_scene_deliveries", 5), ("refresh_round_table", 2)]
)
def test_job_interrupted_mid_write_can_be_restarted(
    spark, small_logs, tmp_path, name, commit
):
    job = getattr(ingest, name)
    with stopped_at_commit(commit):
        job(spark, small_logs, str(tmp_path))
    assert_same_rows(
        job(spark, small_logs, str(tmp_path)).toArrow(),
        run_reference_sql(small_logs, name),
    )
