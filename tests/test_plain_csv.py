"""Tests for CSV files without match IDs: header-based parsing, training, and match reconstruction.

All files, including the malformed records, are synthetic.
"""

import random
from collections import Counter

import pytest

from rallylab import rules
from rallylab.operators import recordings
from rallylab.plans import datasets, raw_files
from rallylab.sources import plain_csv
from rallylab.sources.tables import read_published
from tests.made_up import frame

HEADER = "status,ball_x,ball_y,ball_vx,ball_vy,platform_1p_x,blocker_x,blocker_y,action"
ALIASED_HEADER = '\ufeff"Command", Platform_X ,note,blocker_y,blocker_x,ball_speed_y,ball_speed_x,ball_y,ball_x,status'
RECORDS_SCHEMA = (
    "side string, line_id bigint, frame int, status string, serving_side string"
)


def write(folder, **files: list[str]) -> str:
    folder.mkdir(parents=True)
    for name, lines in files.items():
        (folder / f"{name}.csv").write_text(
            "\r\n".join(lines), encoding="utf-8", newline=""
        )
    return str(folder)


def test_parses_each_line_using_preceding_header(at_scale, tmp_path):
    session = at_scale.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    standard_lines = [f"GAME_ALIVE,{x},2,3,4,5,,7,MOVE_LEFT" for x in range(150)]
    aliased_lines = [
        f'"MOVE_LEFT",5,"a ""note"", long",7,,4,3,2,{x},GAME_ALIVE' for x in range(150)
    ]
    mixed_lines = [
        HEADER,
        *standard_lines[:40],
        "",
        HEADER,
        *standard_lines[40:50],
        ALIASED_HEADER,
        *aliased_lines[50:100],
        HEADER,
        *standard_lines[100:],
    ]
    parsed_df = plain_csv.parse_files(
        session,
        {
            "1P": write(
                tmp_path / "1P", a=mixed_lines, b=[ALIASED_HEADER, *aliased_lines]
            )
        },
    )

    rows = (
        parsed_df.orderBy(*plain_csv.ORDER_COLUMNS)
        .select("reason", "match_id", "platform_2p_x", *HEADER.split(","))
        .collect()
    )
    assert (
        rows
        == [
            (None, None, None, "GAME_ALIVE", x, 2, 3, 4, 5, None, 7, "MOVE_LEFT")
            for x in range(150)
        ]
        * 2
    )
    assert parsed_df.select("split_start").distinct().count() > 10


def test_quarantines_malformed_lines_and_invalid_files_with_reason(spark, tmp_path):
    valid_line = "GAME_ALIVE,1,2,3,4,5,6,7,RESET"
    malformed_lines = {
        "GAME_ALIVE,1,2,3": "wrong number of fields",
        f"{valid_line}{HEADER}": "wrong number of fields",
        'GAME_ALIVE,"1,2,3,4,5,6,7,NONE': "bad ball_x",
        "GAME_ALIVE,1,2,3,4,,6,7,NONE": "bad platform_1p_x",
        "GAME_ALIVE,1,2,3,4,5,6.0,7,NONE": "bad blocker_x",
        ",1,2,3,4,5,6,7,NONE": "bad status",
    }
    dir_1p = write(
        tmp_path / "1P",
        damaged=[HEADER, *malformed_lines, valid_line],
        headless=[valid_line],
        short=[HEADER.replace("ball_vy", "speed"), valid_line],
        doubled=[f"{HEADER},ball_speed_x", f"{valid_line},3"],
    )
    parsed_df = plain_csv.parse_files(
        spark,
        {"1P": dir_1p, "2P": write(tmp_path / "2P", wrong_side=[HEADER, valid_line])},
    )
    assert [row.action for row in plain_csv.accepted(parsed_df).collect()] == ["NONE"]
    assert Counter(
        (row.line, row.reason) for row in plain_csv.rejected(parsed_df).collect()
    ) == Counter(
        [*malformed_lines.items(), (f"{valid_line},3", "two columns ball_vx")]
        + [
            (valid_line, reason)
            for reason in ("no header", "no column ball_vy", "no column platform_x")
        ]
    )


def test_raises_when_both_side_directories_are_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no folder 1P or 2P"):
        raw_files.train_from_plain_csv(spark, str(tmp_path))


def test_rebuilds_matches_across_unkeyed_files(spark, tmp_path):
    expected = {
        "0,GAME_ALIVE,1P": (1, 1, 0, 0, 0, False),
        "1,GAME_2P_WIN,1P": (1, 1, 1, 0, 1, False),
        "5,GAME_1P_WIN,2P": (1, 2, 2, 1, 1, False),
        "0,GAME_DRAW,1P": (1, 3, 3, 2, 2, True),
        "0,GAME_ALIVE,2P": (2, 1, 0, 0, 0, False),
        "9,GAME_ALIVE,2P": (2, 1, 1, 0, 0, False),
        "9,GAME_1P_WIN,1P": (2, 2, 2, 1, 0, False),
        "00,GAME_ALIVE,1P": (3, 1, 0, 0, 0, False),
    }
    header = "frame,status,serving_side"
    lines = list(expected)
    dir_2p = write(
        tmp_path / "2P", b=[header, *lines[3:]], a=[header, *lines[:3], "7,,1P"]
    )
    keyed_df = datasets.rebuild_unkeyed_matches(
        spark, "unused", f"{tmp_path}/out", csv_2p=dir_2p, target_score=2
    )
    assert keyed_df.orderBy(*plain_csv.ORDER_COLUMNS).select(
        *recordings.DERIVED_KEY_COLUMNS
    ).collect() == list(expected.values())
    match_end_row = (
        read_published(spark, f"{tmp_path}/out/records").where("match_end").first()
    )
    assert (match_end_row.side, match_end_row.status) == ("2P", "GAME_DRAW")
    assert (
        read_published(spark, f"{tmp_path}/out/quarantine").first().reason
        == "bad status"
    )


def reference_keys(recording: list[tuple], target_score: int) -> list[tuple]:
    keys = []
    previous = None
    match_no = 0
    match_ended = True
    for side, line_id, frame_no, status, serving_side in recording:
        if match_ended or (
            frame_no == 0
            and serving_side == "1P"
            and not (previous[1] in rules.OUTCOMES and previous[2] == "2P")
        ):
            match_no = match_no + 1
            round_no = 1
            seq = 0
            score_1p = 0
            score_2p = 0
        else:
            round_no = round_no + (
                previous[1] != "GAME_ALIVE" or frame_no <= previous[0]
            )
            seq = seq + 1
        score_1p = score_1p + (status in ("GAME_1P_WIN", "GAME_DRAW"))
        score_2p = score_2p + (status in ("GAME_2P_WIN", "GAME_DRAW"))
        previous = (frame_no, status, serving_side)
        match_ended = target_score in (score_1p, score_2p)
        keys.append(
            (side, line_id, match_no, round_no, seq, score_1p, score_2p, match_ended)
        )
    return keys


@pytest.mark.parametrize("target", [1, 7])
def test_blockwise_keys_match_sequential_reference(at_scale, target):
    rng = random.Random(target)
    statuses = [*["GAME_ALIVE"] * 20, *rules.OUTCOMES, "GAME_OVER"]
    side_recordings = [
        [
            (
                side,
                line_id,
                line_id % 97 * (rng.random() < 0.98),
                rng.choice(statuses),
                rng.choice(rules.SIDES),
            )
            for line_id in sorted(rng.sample(range(-500, 3000), 2500))
        ]
        for side in rules.SIDES
    ]
    records_df = at_scale.createDataFrame(
        rng.sample(sum(side_recordings, []), 5000), RECORDS_SCHEMA
    )
    keyed_df = recordings.rebuild_matches(
        records_df, ["side"], ["line_id"], target
    ).drop(*recordings.REQUIRED_COLUMNS)
    assert sorted(keyed_df.collect()) == [
        keys
        for recording in side_recordings
        for keys in reference_keys(recording, target)
    ]
