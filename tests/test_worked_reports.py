"""Check reports against hand-calculated results on small synthetic logs."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from rallylab import rules
from rallylab.cli import get_jobs
from tests.made_up import (
    timestamp_at,
    make_csv_line,
    make_document,
    frame,
    make_json_line,
    make_league_tables,
    make_line_rows,
    make_reply,
    settings,
    write_tables,
)

SECONDS_PER_DAY = 86_400


def build_ball_frame(seq: int, x: int, y: int, vx: int, vy: int, **overrides) -> dict:
    return frame(
        seq,
        ball_x=x,
        ball_y=y,
        ball_vx=vx,
        ball_vy=vy,
        ball_served=bool(vy),
        **overrides,
    )


def build_second_round_frame(seq: int, *ball_state: int, **overrides) -> dict:
    return build_ball_frame(
        seq,
        *ball_state,
        frame=seq - 51,
        serving_side="2P",
        blocker_x=40,
        blocker_y=240,
        **overrides,
    )


def build_replay_frame(match_id: int, seq: int, *captions: str) -> dict:
    return {
        "match_id": match_id,
        "seq": seq,
        "frame": seq,
        "foreground": [{"content": text} for text in captions],
    }


# 1P serves and misses the boosted return. Then 2P's forced serve hits the blocker, and 2P misses the rebound.
RALLY_TABLES = {
    "match_settings": [settings(difficulty="HARD")],
    "frames": [
        build_ball_frame(0, 95, 410, 0, 0),
        build_ball_frame(1, 95, 410, 7, -7),
        build_ball_frame(2, 102, 403, 7, -7),
        build_ball_frame(3, 109, 396, 7, -7, platform_2p_x=85),
        build_ball_frame(10, 95, 85, 7, -7, platform_2p_x=85),
        build_ball_frame(11, 102, 80, 10, 7, platform_2p_x=90),
        build_ball_frame(40, 150, 280, 10, 7),
        build_ball_frame(50, 180, 433, 10, 7, status="GAME_2P_WIN"),
        build_second_round_frame(200, 95, 80, 0, 0),
        build_second_round_frame(201, 95, 80, -8, 8),
        build_second_round_frame(210, 50, 225, -8, 8),
        build_second_round_frame(211, 42, 230, -8, -8),
        build_second_round_frame(240, 20, 55, -8, -8, status="GAME_1P_WIN"),
    ],
    "actions": [make_reply(40, "1P", "MOVE_LEFT"), make_reply(50, "1P", "RESET")],
}
ACTION_TABLES = {
    "match_settings": [settings(agent_2p=None)],
    "frames": [build_ball_frame(seq, 20, 250, 0, 7) for seq in range(6)],
    "actions": [
        make_reply(seq, "1P", action)
        for seq, action in [
            (0, "MOVE_LEFT"),
            (1, "MOVE_LEFT"),
            (2, "MOVE_RIGHT"),
            (3, "none"),
            (8, None),
            (9, "RESET"),
        ]
    ]
    * 2,
    "key_presses": [
        {"match_id": 1, "seq": seq, "side": "1P", "keymap": "agent"} for seq in (3, 4)
    ],
}
INVALID_LOG_TABLES = {
    "frames": [
        frame(2, ts=timestamp_at(0)),
        frame(3, ts=timestamp_at(0.025), ball_y=431),
        frame(4, ts=timestamp_at(0.055), status="GAME_DRAW", ball_vx=41),
        frame(5, ts=timestamp_at(0.155)),
        frame(9, ts=timestamp_at(9), frame=5),
    ],
    "scene_lines": make_line_rows(
        [
            make_json_line(frame(7)),
            make_json_line(frame(7)),
            make_json_line(frame(8))[:-1],
        ]
    ),
}
LEAGUE_TABLES = make_league_tables(
    [("a", "b", 3, 1), ("b", "a", 0, 3), ("a", "b", 3, 3), ("b", "b", 3, 2)]
)
DATED_LEAGUE_TABLES = LEAGUE_TABLES | {
    "result_docs": [
        doc | {"ended_at": timestamp_at(day * SECONDS_PER_DAY)}
        for doc, day in zip(LEAGUE_TABLES["result_docs"], (0, 6, 7, 7))
    ]
}
REPLAY_TABLES = {
    "replays": [
        build_replay_frame(match_id, 52, "1P: 3", "2P: 1") for match_id in (1, 2, 3)
    ]
    + [
        build_replay_frame(4, 51, "1P: 3", "2P: 1"),
        build_replay_frame(5, 51, "1P: 3", "2P: 1"),
        build_replay_frame(5, 52, "1P: 3"),
    ],
    "result_docs": [
        make_document(match_id, match_id, 3, int(match_id != 2))
        for match_id in (1, 2, 4, 5)
    ],
}

# Compared with the baseline policy, which moves left in every frame of ACTION_TABLES.
LOGGED_COMMAND_COUNTS = {"MOVE_LEFT": 2, "MOVE_RIGHT": 1, "NONE": 1}

REPORT_CASES = {
    "return_rate_by_speed": (
        RALLY_TABLES,
        [("rf", 7, 1, 0, 1, 0.0, 85.0), ("rule", 7, 1, 1, 0, 1.0, None)],
    ),
    "slice_effectiveness": (
        RALLY_TABLES,
        [("HARD", "BOOST", 1, 1, 0, 0, 1.0, 7.0, None)],
    ),
    "serve_advantage": (
        RALLY_TABLES,
        [
            ("HARD", "1P", "RIGHT", False, 1, 0, 1, 0, 0, 0.0, 1.0),
            ("HARD", "2P", "LEFT", True, 1, 0, 1, 0, 0, 0.0, 150.0),
        ],
    ),
    "blocker_impact": (
        RALLY_TABLES,
        [
            ("rf", 1, 0, 0.0, 0, 0, 0, 0, None, 0.0),
            ("rule", 2, 1, 0.5, 0, 1, 0, 1, 0.0, 1.0),
        ],
    ),
    "reaction_delays": (
        RALLY_TABLES,
        [("rf", 2, 0, None, None, None), ("rule", 1, 1, 2.0, 2.0, 2)],
    ),
    "miss_clips": (
        RALLY_TABLES,
        [
            (1, 40, 1, "1P", "rf", 10, 150, 280, 80, 50.0, "MOVE_LEFT"),
            (1, 50, 1, "1P", "rf", 0, 180, 433, 80, 10.0, "NONE"),
            (1, 210, 2, "2P", "rule", 30, 50, 225, 80, 145.0, None),
            (1, 211, 2, "2P", "rule", 29, 42, 230, 80, 118.0, None),
            (1, 240, 2, "2P", "rule", 0, 20, 55, 80, 105.0, None),
        ],
    ),
    "landing_prediction_error": (
        RALLY_TABLES,
        [
            ("HARD", "1P", 10, 1, 130.0, 130.0, 0),
            ("HARD", "2P", 0, 3, (67 + 67 + 8) / 3, 67.0, 1),
            ("HARD", "2P", 20, 1, 98.0, 98.0, 0),
        ],
    ),
    "predict_landing_points": (
        {
            "frames": [
                build_ball_frame(0, 150, 280, 10, 7),
                build_ball_frame(1, 33, 410, 0, 0),
            ]
            * 2
        },
        [
            (1, 0, "1P", 420, 50.0),
            (1, 0, "2P", 70, 850 / 7),
            (1, 1, "1P", 420, 33.0),
            (1, 1, "2P", 70, 33.0),
        ],
    ),
    "ball_heatmap": (
        {
            "frames": [
                build_ball_frame(0, 9, 10, 1, 6),
                build_ball_frame(1, 0, 19, 1, -9),
                build_ball_frame(2, 199, 499, 1, 1),
                build_ball_frame(3, 200, 0, 1, 1),
            ]
            * 2
        },
        [("NORMAL", 0, 10, 2, 1, 2 / 3, 7.5), ("NORMAL", 190, 490, 1, 1, 1 / 3, 1.0)],
    ),
    "normalize_commands": (
        ACTION_TABLES,
        [
            (1, 0, "1P", "MOVE_LEFT", "command"),
            (1, 1, "1P", "MOVE_LEFT", "command"),
            (1, 2, "1P", "MOVE_RIGHT", "command"),
            (1, 3, "1P", "NONE", "invalid"),
            (1, 8, "1P", "NONE", "missing"),
            (1, 9, "1P", "NONE", "reset"),
        ],
    ),
    "command_runs": (
        ACTION_TABLES,
        [
            ("rf", "MOVE_LEFT", 1, 2, 2.0, 2, 1),
            ("rf", "MOVE_RIGHT", 1, 1, 1.0, 1, 0),
            ("rf", "NONE", 2, 3, 1.5, 2, 0),
        ],
    ),
    "reply_coverage": (
        ACTION_TABLES,
        [(1, "1P", 6, 4, 1, 1, 1, 2, 5 / 6), (1, "2P", 6, 0, 0, 6, 0, 0, 0.0)],
    ),
    "rule_agreement_matrix": (
        ACTION_TABLES,
        [
            (
                "1P",
                logged_cmd,
                rule_cmd,
                LOGGED_COMMAND_COUNTS.get(logged_cmd, 0) * is_left,
                float(is_left) if logged_cmd in LOGGED_COMMAND_COUNTS else None,
                0.5,
            )
            for logged_cmd in rules.COMMANDS
            for rule_cmd, is_left in zip(rules.COMMANDS, (1, 0, 0, 0, 0))
        ],
    ),
    "segment_rounds": (
        INVALID_LOG_TABLES,
        [
            (1, 2, 1, True, 2, "GAME_ALIVE"),
            (1, 3, 1, False, 3, "GAME_ALIVE"),
            (1, 4, 1, False, 4, "GAME_DRAW"),
            (1, 5, 2, True, 5, "GAME_ALIVE"),
            (1, 9, 3, True, 5, "GAME_ALIVE"),
        ],
    ),
    "audit_frame_status": (
        INVALID_LOG_TABLES,
        [
            (1, 3, "GAME_ALIVE", "GAME_2P_WIN", 431, 7, 7),
            (1, 4, "GAME_DRAW", "GAME_ALIVE", 250, 41, 7),
        ],
    ),
    "log_gaps": (INVALID_LOG_TABLES, [(1, 0, 1, 2, True, 0), (1, 6, 8, 3, True, 1)]),
    "frame_rate_drops": (
        INVALID_LOG_TABLES,
        [(1, 4, 5, 2, 130_000, 100_000, timestamp_at(0.025))],
    ),
    "agent_win_rates": (
        LEAGUE_TABLES,
        [
            ("a", "1P", 2, 1, 1, 0, 0.5, False),
            ("a", "2P", 1, 1, 0, 0, 1.0, True),
            ("a", "BOTH", 3, 2, 1, 0, 2 / 3, True),
            ("b", "1P", 2, 1, 0, 1, 0.5, False),
            ("b", "2P", 3, 0, 1, 2, 0.0, False),
            ("b", "BOTH", 5, 1, 1, 3, 0.2, False),
        ],
    ),
    "head_to_head_records": (
        LEAGUE_TABLES,
        [
            ("a", "b", 3, 2, 1, 0, 9, 4, 2 / 3, timestamp_at(2)),
            ("b", "a", 3, 0, 1, 2, 4, 9, 0.0, timestamp_at(2)),
        ],
    ),
    "rolling_agent_form": (
        DATED_LEAGUE_TABLES,
        [
            ("a", date(2025, 3, 3), 1, 1, 1, 1, 1.0, 1),
            ("a", date(2025, 3, 9), 1, 1, 2, 2, 1.0, 2),
            ("a", date(2025, 3, 10), 1, 0, 2, 1, 0.5, 0),
            ("b", date(2025, 3, 3), 1, 0, 1, 0, 0.0, 0),
            ("b", date(2025, 3, 9), 1, 0, 2, 0, 0.0, 0),
            ("b", date(2025, 3, 10), 1, 0, 2, 0, 0.0, 0),
        ],
    ),
    "reconcile_replays_with_results": (
        REPLAY_TABLES,
        [
            (1, 52, 52, 3, 1, 52, 3, 1, "AGREES"),
            (2, 52, 52, 3, 1, 52, 3, 0, "SCORE_DIFFERS"),
            (3, 52, 52, 3, 1, None, None, None, "NO_RESULT"),
            (4, 51, 51, 3, 1, 52, 3, 1, "FRAME_DIFFERS"),
            (5, 52, 52, 3, None, 52, 3, 1, "UNREADABLE"),
        ],
    ),
    # The MD5 digests of "0:113" and "0:0" begin with 45a58fe3 and 3eac1f3c.
    "split_examples": (
        {
            "training_lines": make_line_rows(
                [make_csv_line(frame(4, match_id=match_id)) for match_id in (113, 0, 0)]
            )
        },
        [
            (0, 113, 4, "1P", 79, "train"),
            (1, 0, 4, "1P", 80, "validation"),
            (2, 0, 4, "1P", 80, "validation"),
        ],
    ),
}


@pytest.fixture(scope="module")
def reports(spark, tmp_path_factory):
    """Return a future for each report job. The jobs are small, so they run concurrently."""
    data_dirs = {
        name: write_tables(tmp_path_factory.mktemp("logs"), **tables)
        for name, (tables, _) in REPORT_CASES.items()
    }
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                lambda name: get_jobs()[name](spark, data_dirs[name]).toArrow(), name
            )
            for name in REPORT_CASES
        }


@pytest.mark.parametrize("name", REPORT_CASES)
def test_report_matches_expected_rows(reports, name):
    assert (
        sorted(tuple(row.values()) for row in reports[name].result().to_pylist())
        == REPORT_CASES[name][1]
    )
