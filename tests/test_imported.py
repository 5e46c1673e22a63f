"""Tests for importing recordings without join keys into a data directory for downstream jobs. All data is synthetic."""

import json
from pathlib import Path

import pytest

from rallylab import cli
from rallylab.plans import datasets, events, matches
from rallylab.sources.catalog import read_table, read_tables
from rallylab.sources.imported import ImportedLogs
from rallylab.sources.tables import read_published
from tests.comparison import run_reference_sql
from tests.made_up import frame, make_scene

COLUMNS = (
    *(
        "frame",
        "status",
        "ball_x",
        "ball_y",
        "ball_vx",
        "ball_vy",
        "ball_served",
        "serving_side",
    ),
    *("platform_1p_x", "platform_2p_x", "blocker_x", "blocker_y"),
)


def make_round(
    speed: int, returned_vx: int, winner: str = "1P", **overrides
) -> list[dict]:
    """Build the frames of one round: a serve, a return by a paddle moving in the ball's direction, and a miss."""
    serve_velocity = {"ball_vx": speed, "ball_vy": -speed}
    rows = [
        frame(0, ball_y=410, ball_vx=0, ball_vy=0, ball_served=False),
        frame(1, **serve_velocity, ball_y=410),
        frame(2, **serve_velocity, ball_y=82),
        frame(3, ball_y=80, ball_vx=returned_vx, ball_vy=speed, platform_2p_x=85),
        frame(4, ball_vx=returned_vx, ball_vy=speed, status=f"GAME_{winner}_WIN"),
    ]
    return [row | overrides for row in rows]


EASY = make_round(5, 5)
NORMAL = make_round(7, 10, "2P")
HARD = make_round(9, 12, blocker_y=240)


def write_recording(
    path: Path, rows: list[dict], action: str, columns: tuple[str, ...] = COLUMNS
) -> str:
    lines = [
        [*columns, "action"],
        *[[*(str(row[name]) for name in columns), action] for row in rows],
    ]
    path.write_text("".join(",".join(line) + "\n" for line in lines))
    return str(path)


def states(report_df) -> list[tuple]:
    return sorted(
        (row.side, row.match_no, row.import_state) for row in report_df.collect()
    )


def test_three_recordings_are_merged_by_match_and_usable_downstream(at_scale, tmp_path):
    observer_lines = [
        json.dumps({"1P": make_scene(row), "2P": make_scene(row)})
        for row in HARD + EASY
    ]
    (tmp_path / "scenes.jsonl").write_text(
        "\n".join([*observer_lines, "", '{"frame": 1'])
    )
    out_dir = str(tmp_path / "logs")
    report_df = datasets.import_recordings(
        *(at_scale, "unused", out_dir),
        csv_1p=write_recording(
            tmp_path / "one.csv", EASY + NORMAL + NORMAL, "MOVE_LEFT"
        ),
        csv_2p=write_recording(
            tmp_path / "two.csv", NORMAL, "MOVE_RIGHT", COLUMNS[-3::-1]
        ),
        jsonl_dir=str(tmp_path / "scenes.jsonl"),
        target_score=1,
        agent_1p="mine",
    )
    match_ids = {(row.side, row.match_no): row.match_id for row in report_df.collect()}
    easy_id = match_ids["1P", 1]
    normal_id = match_ids["1P", 2]
    repeat_id = match_ids["1P", 3]
    hard_id = match_ids["OBSERVER", 1]
    assert (match_ids["OBSERVER", 2], match_ids["2P", 1]) == (
        easy_id,
        normal_id,
    ) and len({easy_id, normal_id, repeat_id, hard_id}) == 4

    frames_df, settings_df = read_tables(at_scale, out_dir, "frames", "match_settings")
    assert sorted(frames_df.select("match_id", "seq").collect()) == sorted(
        (match_id, seq)
        for match_id in (easy_id, normal_id, repeat_id, hard_id)
        for seq in range(5)
    )
    assert {
        row.match_id: (row.difficulty, row.init_vel)
        for row in settings_df.dropna(subset="started_at").collect()
    } == {
        easy_id: ("EASY", 5),
        normal_id: ("NORMAL", 7),
        repeat_id: ("NORMAL", 7),
        hard_id: ("HARD", 9),
    }
    example_counts_df = (
        datasets.collect_training_data(at_scale, out_dir)
        .groupBy("side", "action")
        .count()
    )
    assert sorted(example_counts_df.collect()) == [
        ("1P", "MOVE_LEFT", 12),
        ("2P", "MOVE_RIGHT", 4),
    ]
    win_rates_df = (
        matches.evaluate_agents(at_scale, out_dir)
        .where("agent = 'mine'")
        .select("difficulty", "win_rate")
    )
    assert sorted(win_rates_df.collect()) == [
        ("EASY", 1.0),
        ("HARD", 1.0),
        ("NORMAL", 0.0),
    ]


def test_incremental_import_adds_only_new_records(spark, tmp_path):
    out_dir = str(tmp_path / "logs")
    partial_csv = write_recording(tmp_path / "one.csv", EASY + NORMAL[:3], "NONE")
    options = [
        "--out-dir",
        out_dir,
        "--csv-1p",
        partial_csv,
        "--target-score",
        "1",
        "--still-recording",
    ]
    cli.main(["import_recordings", "unused", *options, "--save", f"{tmp_path}/first"])
    assert states(read_published(spark, f"{tmp_path}/first")) == [
        ("1P", 1, "added"),
        ("1P", 2, "open"),
    ]

    paths = write_recording(
        tmp_path / "renamed.csv", EASY + NORMAL, "NONE"
    ), write_recording(tmp_path / "two.csv", EASY, "NONE")
    second_report_df = datasets.import_recordings(
        spark, "unused", out_dir, *paths, target_score=1, still_recording=True
    )
    assert states(second_report_df) == [
        ("1P", 1, "known"),
        ("1P", 2, "added"),
        ("2P", 1, "joined"),
    ]
    assert [
        df.count()
        for df in read_tables(spark, out_dir, "frames", "actions", "match_settings")
    ] == [10, 15, 2]


def test_recordings_are_merged_despite_different_missing_and_duplicate_lines(
    spark, tmp_path
):
    def make_long_round(serving_side: str) -> list[dict]:
        rows = [
            frame(seq, serving_side=serving_side, ball_y=100 + seq, ball_served=seq > 0)
            for seq in range(200)
        ]
        return [*rows[:-1], rows[-1] | {"status": "GAME_DRAW"}]

    frames = make_long_round("1P") + make_long_round("2P")
    out_dir = str(tmp_path / "logs")
    missing_first_round_end = frames[:199] + frames[200:300] + frames[290:]
    paths = (
        write_recording(tmp_path / "one.csv", missing_first_round_end, "MOVE_LEFT"),
        write_recording(
            tmp_path / "two.csv",
            frames[:50] + frames[40:120] + frames[123:],
            "MOVE_RIGHT",
        ),
    )
    assert states(datasets.import_recordings(spark, "unused", out_dir, *paths)) == [
        ("1P", 1, "added"),
        ("2P", 1, "joined"),
    ]

    store = ImportedLogs(spark, out_dir)
    expected = [(seq, seq % 200) for seq in range(400) if seq != 199]
    assert sorted(store.read("frames").select("seq", "frame").collect()) == expected
    action_seqs = sorted(
        row.seq for row in store.read("actions").where("side = '2P'").collect()
    )
    assert action_seqs == [seq for seq in range(400) if seq not in (120, 121, 122, 199)]
    assert store.read("unplaced").select("seq", "side").collect() == [(199, "2P")]


def test_recovers_matches_and_actions_from_corrupted_sample_recordings(
    spark, large_logs, tmp_path
):
    counts_query = "SELECT count(DISTINCT match_id), count(DISTINCT (match_id, seq, side)) FROM result"
    match_count, action_count = (
        run_reference_sql(large_logs, "load_training_csv", counts_query)
        .to_pylist()[0]
        .values()
    )
    datasets.import_recordings(spark, large_logs, str(tmp_path))
    settings_df, actions_df = read_tables(
        spark, str(tmp_path), "match_settings", "actions"
    )
    assert settings_df.count() == pytest.approx(match_count, rel=0.05)
    assert actions_df.count() == pytest.approx(action_count, rel=0.05)


def test_interrupted_import_can_be_retried(spark, tmp_path, monkeypatch):
    original_append = ImportedLogs._append

    def fail_on_imports_table(self, name, df):
        if name == "imports":
            raise InterruptedError
        original_append(self, name, df)

    args = (
        spark,
        "unused",
        str(tmp_path / "logs"),
        write_recording(tmp_path / "one.csv", HARD, "NONE"),
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ImportedLogs, "_append", fail_on_imports_table)
        datasets.import_recordings(*args)
    assert states(datasets.import_recordings(*args)) == [("1P", 1, "added")]
    frames_df, actions_df, settings_df = read_tables(
        spark, args[2], "frames", "actions", "match_settings"
    )
    assert (
        frames_df.distinct().count(),
        actions_df.distinct().count(),
        settings_df.count(),
    ) == (5, 5, 1)


def test_settings_inference_is_robust_to_outlier_and_duplicate_frames(spark, logs):
    def make_match(match_id: int, *rounds: list[dict]) -> list[dict]:
        return [
            row | {"match_id": match_id, "seq": seq}
            for seq, row in enumerate(sum(rounds, []))
        ]

    mostly_easy = make_match(1, EASY, EASY, make_round(9999, 10002, blocker_y=240))
    data_dir = logs(
        frames=mostly_easy
        + mostly_easy[10:] * 4
        + make_match(2, NORMAL, EASY)
        + [frame(0, match_id=3)]
    )
    assert sorted(events.infer_match_settings(spark, data_dir).collect()) == [
        (1, "EASY", 5, 15, 5, 0, 2),
        (2, "NORMAL", 5, 10, 0, 1, 1),
        (3, None, None, 1, 0, 0, 0),
    ]


def test_inferred_settings_mostly_match_logged_settings(spark, large_logs):
    logged = {
        row.match_id: row
        for row in events.audit_played_settings(spark, large_logs).collect()
    }
    inferred = events.infer_match_settings(spark, large_logs).collect()
    assert (
        len(inferred)
        == read_table(spark, large_logs, "frames").select("match_id").distinct().count()
    )
    for column in ("difficulty", "init_vel"):
        is_correct = [
            row[column] == logged[row.match_id][column]
            for row in inferred
            if row[column] is not None
        ]
        assert len(is_correct) > 0.6 * len(inferred) and sum(is_correct) > 0.9 * len(
            is_correct
        )
