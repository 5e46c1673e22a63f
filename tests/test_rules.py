"""Tests with expected values derived by hand from the game rules."""

import random
from fractions import Fraction

from pyspark.sql import functions as F

from rallylab.functions.commands import command_from_keys, rule_command
from rallylab.functions.court import predict_ball_x, expected_status, predict_landing_x
from rallylab.plans import events, health, matches, rallies
from rallylab.sources.tables import read_published
from tests.made_up import frame, make_reply, settings


def evaluate_expression(spark, expression, schema: str, rows: list[tuple]) -> list:
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def collect_sorted_tuples(df, *columns: str) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns).collect()))


def test_status_bounds_are_strict_and_win_takes_precedence_over_draw(spark):
    cases = {
        (430, 7, 7): "GAME_ALIVE",
        (431, 7, 7): "GAME_2P_WIN",
        (60, 7, -7): "GAME_ALIVE",
        (59, 7, -7): "GAME_1P_WIN",
        (250, 43, 40): "GAME_ALIVE",
        (250, -41, 41): "GAME_DRAW",
        (431, 41, 41): "GAME_2P_WIN",
    }
    statuses = evaluate_expression(
        spark, expected_status(), "ball_y int, ball_vx int, ball_vy int", list(cases)
    )
    assert statuses == list(cases.values())


def compute_landing_x(spark, rows: list[tuple]) -> list[float]:
    return evaluate_expression(
        spark,
        predict_landing_x(F.col("target")),
        "ball_x int, ball_y int, ball_vx int, ball_vy int, target int",
        rows,
    )


def test_predicts_landing_points(spark):
    cases = {
        (95, 410, 0, 0, 420): 95,
        (95, 350, 7, 7, 420): 165,
        (180, 400, 7, 7, 420): 200,
        (10, 400, -10, 7, 420): 130 / 7,
        (95, 80, 7, 7, 420): 35,
        (95, 80, -7, 7, 420): 155,
        (95, 410, 7, -7, 420): 125,
        (95, 80, 7, 7, 70): 145,
        (50, 420, 7, 7, 420): 50,
    }
    assert compute_landing_x(spark, list(cases)) == list(cases.values())


def test_landing_point_matches_wall_reflection_simulation(spark):
    def simulate_landing_x(x, y, vx, vy, target_y):
        x = Fraction(x)
        step_x = Fraction(vx, abs(vy))
        step_y = vy // abs(vy)
        while y != target_y:
            step_y = step_y if 0 <= y + step_y <= 500 else -step_y
            x, y = x + step_x, y + step_y
            if not 0 <= x <= 200:
                x, step_x = (-x if x < 0 else 400 - x), -step_x
        return float(x)

    rng = random.Random(0)
    rows = [
        (
            rng.randint(0, 200),
            rng.randint(0, 500),
            rng.randint(-44, 44),
            rng.choice([-1, 1]) * rng.randint(1, 41),
            target_y,
        )
        for target_y in [70, 420] * 200
    ]
    assert compute_landing_x(spark, rows) == [simulate_landing_x(*row) for row in rows]


def test_predicted_ball_x_matches_frame_simulation_with_ball_size(spark):
    def simulate_ball_x(x, vx, num_frames):
        for _ in range(num_frames):
            x = min(max(x + vx, 0), 190)
            vx = -vx if x in (0, 190) else vx
        return x

    rng = random.Random(0)
    rows = [
        (rng.randint(1, 189), rng.randint(-44, 44), rng.randint(0, 120))
        for _ in range(500)
    ]
    positions = evaluate_expression(
        spark,
        predict_ball_x(F.col("frames")),
        "ball_x int, ball_vx int, frames int",
        rows,
    )
    assert positions == [simulate_ball_x(*row) for row in rows]


def test_first_key_in_keymap_takes_precedence(spark):
    cases = [
        (("1P", "agent", ["RIGHT", "LEFT", "DOWN", "UP"]), "SERVE_TO_LEFT"),
        (("1P", "local", ["UP", "RIGHT", "LEFT"]), "MOVE_LEFT"),
        (("1P", "local", ["LEFT", "SLASH"]), "SERVE_TO_RIGHT"),
        (("2P", "local", [None, "A", "d"]), "MOVE_RIGHT"),
        (("2P", "agent", ["LEFT"]), "NONE"),
        (("2P", "agent", None), "NONE"),
    ]
    rows, commands = map(list, zip(*cases))
    assert (
        evaluate_expression(
            spark,
            command_from_keys(),
            "side string, keymap string, pressed array<string>",
            rows,
        )
        == commands
    )


def test_rule_baseline_does_not_move_within_dead_zone(spark):
    frames_df = spark.createDataFrame(
        [frame(0, ball_x=x, ball_vx=0, side="1P") for x in (94, 95, 105, 106)]
    )
    assert [row[0] for row in frames_df.select(rule_command()).collect()] == [
        "MOVE_LEFT",
        "NONE",
        "NONE",
        "MOVE_RIGHT",
    ]


def test_fills_defaults_and_validates_settings(spark, logs):
    rows = [
        settings(1),
        settings(2, difficulty="hard", game_over_score=16, init_vel=0),
        settings(3, difficulty="EASY", init_vel=30),
    ]
    assert collect_sorted_tuples(
        health.validate_match_settings(spark, logs(match_settings=rows)), "*"
    ) == [
        (1, "NORMAL", 3, 7, 3, "", True, False),
        (2, "hard", 16, 0, 0, "difficulty,game_over_score,init_vel", False, False),
        (3, "EASY", 3, 30, 1, "", True, True),
    ]


def test_draws_score_for_both_sides_and_rounds_after_match_end_are_ignored(spark, logs):
    status_by_code = {"1": "GAME_1P_WIN", "2": "GAME_2P_WIN", "D": "GAME_DRAW"}
    round_end_frames = [
        frame(seq, match_id=match_id, status=status_by_code[code])
        for match_id, outcomes in enumerate(["1211222", "22D", "12DD", "12"])
        for seq, code in enumerate(outcomes)
    ]
    results_df = matches.score_matches(spark, logs(frames=round_end_frames))
    assert collect_sorted_tuples(
        results_df, "match_id", "side", "player_rank", "player_status", "summary"
    ) == [
        (0, "1P", 1, "GAME_PASS", "1P wins! Final score: 3-1"),
        (0, "2P", 2, "GAME_OVER", "1P wins! Final score: 3-1"),
        (1, "1P", 2, "GAME_OVER", "2P wins! Final score: 1-3"),
        (1, "2P", 1, "GAME_PASS", "2P wins! Final score: 1-3"),
        (2, "1P", 1, "GAME_DRAW", "No one wins! Final score: 3-3"),
        (2, "2P", 1, "GAME_DRAW", "No one wins! Final score: 3-3"),
    ]


def test_classifies_slices(spark, logs):
    cases = [
        ((95, 7, 7, 5), "BOOST", 10),
        ((95, 10, 7, 5), "BOOST", 10),
        ((95, -7, 7, -5), "BOOST", -10),
        ((95, 10, 7, 0), "FLAT", 7),
        ((95, 7, 7, -5), "REVERSE", -7),
        ((95, -10, -7, 5), "REVERSE", 7),
        ((185, 7, 7, 5), "WALL", -7),
    ]
    frames = []
    for match_id, ((x, vx, vy, paddle_dx), _, out_vx) in enumerate(cases):
        base_fields = {
            "match_id": match_id,
            "ball_x": x,
            "ball_y": 405 if vy > 0 else 85,
        }
        frames.append(
            frame(
                0,
                **base_fields,
                ball_vx=vx,
                ball_vy=vy,
                platform_1p_x=x - 30,
                platform_2p_x=x - 30,
            )
        )
        frames.append(
            frame(
                1,
                **base_fields,
                ball_vx=out_vx,
                ball_vy=-vy,
                platform_1p_x=x - 30 + paddle_dx,
                platform_2p_x=x - 30 + paddle_dx,
            )
        )
    actual = collect_sorted_tuples(
        events.classify_slices(spark, logs(frames=frames)),
        "match_id",
        "slice_kind",
        "expected_vx",
        "ok",
    )
    assert actual == [
        (match_id, kind, out_vx, True)
        for match_id, (_, kind, out_vx) in enumerate(cases)
    ]


def build_ace_round() -> dict[str, list[dict]]:
    """Build a round where 1P serves right, the ball bounces off both walls, and a stationary 2P misses in frame 52."""
    frames = [frame(0, ball_y=410, ball_vx=0, ball_vy=0, ball_served=False)]
    for first_seq, last_seq, x, vx in (
        (1, 14, 95, 7),
        (15, 42, 190, -7),
        (43, 52, 0, 7),
    ):
        frames += [
            frame(
                seq,
                ball_x=x + vx * (seq - first_seq),
                ball_y=417 - 7 * seq,
                ball_vx=vx,
                ball_vy=-7,
            )
            for seq in range(first_seq, last_seq + 1)
        ]
    frames[-1]["status"] = "GAME_1P_WIN"
    actions = [
        make_reply(seq, side, "SERVE_TO_RIGHT" if (seq, side) == (0, "1P") else "NONE")
        for seq in range(52)
        for side in ("1P", "2P")
    ]
    return {"frames": frames, "actions": actions, "match_settings": [settings()]}


def test_single_round_end_to_end(spark, logs):
    data = logs(**build_ace_round())
    assert collect_sorted_tuples(matches.summarize_rounds(spark, data), "*") == [
        (1, 1, 0, 52, 53, 52, "1P", 1, "GAME_1P_WIN", 7, -7, True)
    ]
    assert collect_sorted_tuples(
        events.serve_events(spark, data), "seq", "direction", "forced", "ok"
    ) == [(1, "RIGHT", False, True)]
    assert collect_sorted_tuples(
        rallies.rally_shots(spark, data), "kind", "end_seq", "shot_result", "wall_hits"
    ) == [("SERVE", 52, "WON", 2)]
    assert collect_sorted_tuples(
        matches.evaluate_agents(spark, data), "agent", "misses", "win_rate"
    ) == [("rf", 0, None), ("rule", 1, None)]


def test_audit_detects_and_writes_only_injected_violations(spark, logs, tmp_path):
    tables = build_ace_round()
    tables["frames"][1]["ball_x"] = 96
    tables["frames"][52] |= {"platform_2p_x": 85, "status": "GAME_DRAW"}
    summary_df = events.audit_game_rules(spark, logs(**tables), str(tmp_path))
    assert collect_sorted_tuples(summary_df, "rule_name", "checked", "violations") == [
        ("blocker", 0, 0),
        ("paddle", 104, 1),
        ("serve", 1, 1),
        ("slice", 0, 0),
        ("speedup", 0, 0),
        ("status", 53, 1),
    ]
    violations_df = read_published(spark, f"{tmp_path}/violations")
    assert collect_sorted_tuples(violations_df, "seq", "rule_name", "side") == [
        (1, "serve", None),
        (52, "paddle", "2P"),
        (52, "status", None),
    ]


def test_audits_expected_collisions(spark, logs):
    cases = [
        ((186, 250, 7, 7), (190, 257, -7, 7), ("RIGHT_WALL", "OK")),
        ((186, 250, 7, 7), (193, 257, 7, 7), ("RIGHT_WALL", "NO_BOUNCE")),
        ((3, 150, -7, 7), (4, 157, 7, 7), ("LEFT_WALL", "MISPLACED")),
        ((95, 405, 7, 7), (102, 410, 7, -7), ("1P", "OK")),
        ((95, 405, 7, 7), (102, 412, 7, -7), ("1P", "MISPLACED")),
        ((95, 90, 7, -35), (102, 55, 7, -35), ("2P", "NO_BOUNCE")),
        ((85, 240, 7, 7), (90, 247, -7, 7), ("BLOCKER", "OK")),
        ((20, 405, 7, 7), (27, 412, 7, 7), None),
        ((95, 410, 7, -7), (102, 403, 7, -7), ("1P", "NOT_JUDGED")),
    ]
    ball_columns = ("ball_x", "ball_y", "ball_vx", "ball_vy")
    frames = [
        frame(
            seq,
            match_id=match_id,
            blocker_x=100,
            blocker_y=240,
            **dict(zip(ball_columns, case[seq])),
        )
        for match_id, case in enumerate(cases)
        for seq in (0, 1)
    ]
    audit_df = events.audit_bounce_positions(
        spark, logs(frames=frames, match_settings=[settings(6, difficulty="HARD")])
    )
    assert collect_sorted_tuples(audit_df, "match_id", "surface", "verdict") == [
        (i, *case[2]) for i, case in enumerate(cases) if case[2]
    ]


def test_wall_and_paddle_collisions_are_audited_independently(spark, logs):
    cases = [
        ((186, 405, 7, 7), (190, 410, -7, -7), ("OK", "OK", "OK")),
        ((186, 405, 7, 7), (190, 410, 7, -7), ("NO_BOUNCE", "NO_BOUNCE", "OK")),
        ((186, 405, 7, 7), (190, 412, -7, 7), ("NO_BOUNCE", "OK", "NO_BOUNCE")),
        (
            (186, 410, 7, -7),
            (193, 403, 7, -7),
            ("NO_BOUNCE", "NO_BOUNCE", "NOT_JUDGED"),
        ),
        ((186, 410, 7, -7), (190, 403, -7, -7), ("NOT_JUDGED", "OK", "NOT_JUDGED")),
    ]
    ball_columns = ("ball_x", "ball_y", "ball_vx", "ball_vy")
    frames = [
        frame(
            seq,
            match_id=match_id,
            platform_1p_x=160,
            **dict(zip(ball_columns, case[seq])),
        )
        for match_id, case in enumerate(cases)
        for seq in (0, 1)
    ]
    audit_df = events.audit_bounce_positions(spark, logs(frames=frames))
    assert collect_sorted_tuples(
        audit_df, "match_id", "verdict", "wall_verdict", "body_verdict"
    ) == [(i, *case[2]) for i, case in enumerate(cases)]


def test_every_bounce_and_contact_has_a_verdict(spark, messy_logs):
    audit_rows = events.audit_bounce_positions(spark, messy_logs).collect()
    event_keys = [
        collect_sorted_tuples(job(spark, messy_logs), "match_id", "seq")
        for job in (events.wall_bounces, events.contact_events)
    ]
    assert all(row.verdict for row in audit_rows) and {
        *event_keys[0],
        *event_keys[1],
    } <= {row[:2] for row in audit_rows}
