"""Boundary-condition tests for reports and audits, with hand-computed expected results."""

import math

import pytest

from rallylab.plans import datasets, events, health, ingest, matches, training
from rallylab.sources.tables import read_published
from tests.made_up import (
    timestamp_at,
    make_csv_line,
    make_document,
    frame,
    make_line_rows,
    make_reply,
    settings,
)

AWAITING_SERVE = {"ball_served": False, "ball_vx": 0, "ball_vy": 0, "ball_y": 410}


def collect_sorted_tuples(df, *columns: str) -> list[tuple]:
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def test_winning_exactly_half_of_comparisons_is_not_a_majority(spark, logs):
    match_specs = [
        ("EASY", "rule", "GAME_1P_WIN", 100),
        ("EASY", "rule", "GAME_DRAW", 100),
        ("EASY", "other", "GAME_1P_WIN", 400),
        ("HARD", "rule", "GAME_1P_WIN", 100),
        ("HARD", "other", "GAME_1P_WIN", 102),
    ]
    frames = [
        frame(length, match_id=i, status=status)
        for i, (*_, status, length) in enumerate(match_specs)
    ]
    match_settings = [
        settings(i, difficulty=row[0], agent_2p=row[1], game_over_score=1)
        for i, row in enumerate(match_specs)
    ]
    comparison_df = matches.compare_with_baseline(
        spark, logs(frames=frames, match_settings=match_settings)
    )
    assert collect_sorted_tuples(comparison_df, *comparison_df.columns) == [
        ("EASY", 200, 100, 100, 0, 0.5, -0.5, 2, 1, 0.5, True, True, False, False),
        ("HARD", 101, 100, 1, 0, 1, -1, 1, 1, 1, True, True, True, True),
    ]


def test_exactly_90_percent_of_target_frame_rate_is_not_slow(spark, logs):
    frames = [
        frame(seq, match_id=i, ts=timestamp_at(seq / 54))
        for i in (1, 2, 3)
        for seq in range(55)
        if i == 1 or seq != 9
    ]
    frames += [
        frame(0, match_id=4),
        frame(0, match_id=4),
        frame(1, match_id=4, ts=None),
    ]
    rates_df = health.match_frame_rate(
        spark, logs(frames=frames, match_settings=[settings(3, fps=30)])
    )
    assert collect_sorted_tuples(rates_df, *rates_df.columns) == [
        (1, 55, 1_000_000, 54, 60, False),
        (2, 54, 1_000_000, 53, 60, True),
        (3, 54, 1_000_000, 53, 30, False),
        (4, 1, 0, None, 60, None),
    ]


def test_functional_acceptance_requires_unforced_serve_movement_and_two_finished_rounds(
    spark, logs
):
    def played(start_seq: int, serving_side: str, match_id: int = 1) -> list[dict]:
        rows = [
            frame(start_seq, frame=149, **AWAITING_SERVE),
            frame(start_seq + 1, frame=150, platform_1p_x=85, platform_2p_x=75),
        ]
        rows.append(frame(start_seq + 9, frame=158, status="GAME_DRAW"))
        return [
            row | {"serving_side": serving_side, "match_id": match_id} for row in rows
        ]

    data = logs(
        frames=played(0, "1P") + played(10, "2P") + played(0, "1P", match_id=2),
        actions=[
            make_reply(seq, "1P", "SERVE_TO_RIGHT", match_id=i)
            for i, seq in ((1, 0), (1, 10), (2, 0))
        ],
        match_settings=[settings(1), settings(2, agent_1p="brief", agent_2p=None)],
    )
    verdicts_df = matches.functional_acceptance(spark, data)
    assert collect_sorted_tuples(verdicts_df, *verdicts_df.columns) == [
        ("brief", "1P", 1, 1, 1, 0, 1, False),
        ("rf", "1P", 1, 2, 1, 0, 2, True),
        ("rule", "2P", 1, 2, 0, 1, 2, False),
    ]


def test_stability_acceptance_fails_on_any_single_fault(spark, logs):
    faults = [
        {},
        {"ball_vy": 7},
        {"status": "GAME_ALIVE"},
        {"status": "GAME_DRAW"},
        {"ts": timestamp_at(2)},
        {},
    ]
    final_state = {"ball_vy": 8, "status": "GAME_2P_WIN", "ball_y": 431}
    frames = [frame(seq, match_id=i) for i in range(6) for seq in range(100)]
    frames += [
        frame(100, match_id=i, **(final_state | fault))
        for i, fault in enumerate(faults)
    ]
    match_settings = [
        settings(i, difficulty="HARD", init_vel=8 if i == 5 else None) for i in range(6)
    ]
    verdicts_df = matches.stability_acceptance(
        spark, logs(frames=frames, match_settings=match_settings)
    )
    assert collect_sorted_tuples(
        verdicts_df,
        "match_id",
        "speedups_wrong",
        "broken_rounds",
        "draws_wrong",
        "slow",
        "passed",
    ) == [
        (0, 0, 0, 0, False, True),
        (1, 1, 0, 0, False, False),
        (2, 0, 1, 0, False, False),
        (3, 0, 0, 1, False, False),
        (4, 0, 0, 0, True, False),
    ]


def test_blocker_may_be_stationary_only_in_frame_two_and_reverse_only_at_wall(
    spark, logs
):
    frames = [
        frame(seq, blocker_x=x) for seq, x in enumerate([-300, 0, 0, 5, 0, 5, 5, 15])
    ]
    motion_df = events.blocker_motion(
        spark, logs(frames=frames, match_settings=[settings(difficulty="HARD")])
    )
    assert collect_sorted_tuples(
        motion_df, "seq", "step", "direction", "turns", "ok"
    ) == [
        (2, 0, "STILL", False, True),
        (3, 5, "RIGHT", False, True),
        (4, -5, "LEFT", True, False),
        (5, 5, "RIGHT", False, True),
        (6, 0, "STILL", False, False),
        (7, 10, "RIGHT", False, False),
    ]


def test_speedup_intervals_are_measured_from_serve_frame(spark, logs):
    ball_vy_by_seq = {30: -7, 100: 7, 129: 7, 130: -8, 230: 8}
    frames = [
        frame(29, **AWAITING_SERVE),
        *[frame(seq, ball_vy=vy) for seq, vy in ball_vy_by_seq.items()],
    ]
    speedups_df = events.speedup_events(spark, logs(frames=frames))
    assert collect_sorted_tuples(speedups_df, *speedups_df.columns[3:]) == [
        (130, 1, 8, 8, True),
        (230, 2, 9, 8, False),
    ]


def test_replay_ingest_parses_first_well_formed_objects_and_captions(spark, logs):
    sprites = [
        ("obstacle", 450, 1000),
        ("ball", 400, 431),
        ("ball", 500, 1),
        ("board_2p", 560, 70),
    ]
    captions = ["1P: -1", "1P: 02", "1P: 3", "2p: 1", "Speed: (-7, 8)"]
    replay_frame = {
        "match_id": 1,
        "seq": 5,
        "frame": 4,
        "foreground": [{"content": text} for text in captions],
    }
    replay_frame["object_list"] = [
        dict(zip(("image_id", "x", "y"), sprite)) for sprite in sprites
    ]
    [row] = ingest.ingest_replays(
        spark, logs(replays=[replay_frame, replay_frame])
    ).collect()
    assert tuple(row) == (
        1,
        5,
        4,
        "GAME_2P_WIN",
        0,
        431,
        -7,
        8,
        None,
        None,
        160,
        70,
        0,
        0,
        2,
        None,
    )


def test_round_start_audit_counts_violations_per_rule(spark, logs):
    faults = {
        0: {"platform_2p_x": 75},
        1: {"ball_x": 96},
        2: {"ball_vx": 1},
        149: {},
        150: {},
    }
    audit_df = events.audit_round_starts(
        spark,
        logs(frames=[frame(seq, **AWAITING_SERVE) | faults[seq] for seq in faults]),
    )
    assert collect_sorted_tuples(audit_df, *audit_df.columns[1:]) == [
        ("ball_at_rest", 5, 1, 2),
        ("ball_on_paddle", 5, 1, 1),
        ("court_reset", 1, 1, 0),
        ("served_in_time", 5, 1, 150),
    ]


def test_settings_audit_flags_speed_and_difficulty_mismatches(spark, logs):
    frames = [
        frame(0, **AWAITING_SERVE),
        frame(1, ball_vy=-9),
        frame(5, match_id=2, blocker_y=240),
    ]
    audit_df = events.audit_played_settings(spark, logs(frames=frames))
    assert collect_sorted_tuples(
        audit_df, "match_id", "serve_speed", "speed_ok", "difficulty_ok"
    ) == [
        (1, 9, False, True),
        (2, None, None, False),
    ]


def test_free_flight_audit_flags_position_and_velocity_anomalies(spark, logs):
    trajectory = [
        (95, 250, 7),
        (102, 257, 7),
        (120, 264, 7),
        (127, 271, -7),
        (120, 278, -7),
    ]
    frames = [
        frame(seq, ball_x=x, ball_y=y, ball_vx=vx)
        for seq, (x, y, vx) in enumerate(trajectory)
    ]
    audit_df = events.audit_free_flight(spark, logs(frames=[*frames, frame(9)]))
    assert collect_sorted_tuples(
        audit_df, "seq", "expected_x", "position_ok", "velocity_ok"
    ) == [
        (2, 109, False, True),
        (3, 127, True, False),
    ]


def test_serve_audit_validates_serves_against_commands(spark, logs):
    cases = [
        ("SERVE_TO_RIGHT", 9, {}, "OK"),
        ("SERVE_TO_LEFT", 9, {}, "WRONG_WAY"),
        ("SERVE_TO_LEFT", 9, AWAITING_SERVE, "IGNORED"),
        ("NONE", 149, {}, "UNASKED"),
        ("NONE", 150, {}, "FORCED"),
        (None, 150, {}, "UNKNOWN"),
    ]
    frames = [
        frame(seq - 1, match_id=i, **AWAITING_SERVE)
        for i, (_, seq, *_) in enumerate(cases)
    ]
    frames += [
        frame(seq, match_id=i, **overrides)
        for i, (_, seq, overrides, _) in enumerate(cases)
    ]
    actions = [
        make_reply(seq - 1, "1P", action, match_id=i)
        for i, (action, seq, *_) in enumerate(cases)
        if action
    ]
    audit_df = events.audit_serve_commands(spark, logs(frames=frames, actions=actions))
    assert collect_sorted_tuples(audit_df, "match_id", "verdict") == [
        (i, case[-1]) for i, case in enumerate(cases)
    ]


def test_randomness_audit_flags_eleven_identical_starts_as_biased_and_lists_illegal_spawns(
    spark, logs, tmp_path
):
    frames = [frame(10 * i + 2, frame=2, blocker_x=5, blocker_y=240) for i in range(11)]
    frames += [
        frame(0, blocker_x=-220, blocker_y=240),
        frame(10, frame=0, blocker_x=-200, blocker_y=240),
    ]
    data = logs(frames=frames, match_settings=[settings(difficulty="HARD")])
    stats_by_outcome = {
        row[:2]: row[2:]
        for row in events.audit_random_choices(spark, data, str(tmp_path)).collect()
    }
    assert stats_by_outcome["blocker_direction", "LEFT"] == (11, 5.5, 11, True)
    assert stats_by_outcome["blocker_spawn", "ILLEGAL"] == (
        1,
        0,
        pytest.approx(9),
        False,
    )
    assert read_published(spark, f"{tmp_path}/illegal").collect() == [
        (1, 10, "blocker_spawn")
    ]


def test_final_speed_must_be_consistent_with_a_valid_serve_frame(spark, logs):
    verdict_by_length = {
        1: "BAD_SPEED",
        2: "CERTIFIED",
        249: "CERTIFIED",
        250: "BAD_SPEED",
    }
    documents = [
        make_document(length, length, 3, 0, frame_used=length)
        for length in verdict_by_length
    ] + [make_document(9, 9, 3, 3)]
    data = logs(
        result_docs=documents,
        match_settings=[settings(match_id) for match_id in (*verdict_by_length, 9)],
    )
    assert dict(
        collect_sorted_tuples(
            ingest.certify_hosted_results(spark, data), "match_id", "verdict"
        )
    ) == verdict_by_length | {9: "BAD_DRAW"}


def test_feature_drift_psi_with_two_bin_edges(spark, logs):
    training_lines = [make_csv_line(frame(0, ball_y=y)) for y in (100, 100, 200)]
    frames = [frame(seq, ball_y=y) for seq, y in enumerate((200, 201))]
    data = logs(
        training_lines=make_line_rows(training_lines),
        frames=frames,
        match_settings=[settings()],
    )
    [row] = (
        training.monitor_feature_drift(spark, data)
        .where("feature = 'ball_y'")
        .collect()
    )
    psi = sum(
        (current - baseline) * math.log(current / baseline)
        for current, baseline in ((1 / 5, 3 / 6), (2 / 5, 2 / 6), (2 / 5, 1 / 6))
    )
    assert row[3:] == (3, 2, 3, pytest.approx(psi), True, 1)


def test_comebacks_skip_tied_scores_and_count_match_points_from_first_round(
    spark, logs
):
    statuses = {"1": "GAME_1P_WIN", "2": "GAME_2P_WIN", "=": "GAME_DRAW"}
    outcomes_by_match = {1: "221112", 2: "1211", 3: "2", 4: "===", 5: "11", 6: "12211"}
    frames = [
        frame(seq, match_id=i, status=statuses[outcome])
        for i in outcomes_by_match
        for seq, outcome in enumerate(outcomes_by_match[i])
    ]
    comebacks_df = matches.match_comebacks(
        spark, logs(frames=frames * 2, match_settings=[settings(3, game_over_score=1)])
    )
    assert collect_sorted_tuples(comebacks_df, *comebacks_df.columns) == [
        (1, "1P", 3, 2, 5, 2, True, 1, 3),
        (2, "1P", 3, 1, 4, 0, False, 0, 0),
        (3, "2P", 0, 1, 1, 0, False, 0, 1),
        (6, "1P", 3, 2, 5, 1, True, 2, 2),
    ]


def test_serve_keys_take_precedence_over_move_keys_and_bindings_are_per_side(
    spark, logs
):
    cases = [
        ("1P", "agent", ["RIGHT", "LEFT"], "MOVE_LEFT"),
        ("1P", "agent", ["LEFT", "DOWN"], "SERVE_TO_RIGHT"),
        ("1P", "agent", ["PERIOD", "a"], "NONE"),
        ("1P", "local", ["SLASH", "PERIOD"], "SERVE_TO_LEFT"),
        ("1P", "local", ["UP", "RIGHT"], "MOVE_RIGHT"),
        ("2P", "local", ["d", "d", "LEFT"], "MOVE_RIGHT"),
        ("2P", "agent", ["Q"], "NONE"),
        ("2P", "agent", None, "NONE"),
    ]
    key_presses = [
        {"match_id": 1, "seq": seq, "side": side, "keymap": keymap, "pressed": pressed}
        for seq, (side, keymap, pressed, _) in enumerate(cases)
    ]
    labels_df = datasets.label_key_presses(spark, logs(key_presses=key_presses * 2))
    assert collect_sorted_tuples(labels_df, *labels_df.columns) == [
        (1, seq, case[0], case[-1]) for seq, case in enumerate(cases)
    ]
