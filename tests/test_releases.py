"""Tests for auditing matches from multiple releases in one run, each against the rules in effect at its start."""

from datetime import datetime, timedelta, timezone

import pytest

from rallylab.operators.releases import Release, RuleBook
from rallylab.plans import datasets, events
from rallylab.rules import Rules
from rallylab.sources.tables import read_published
from tests.comparison import assert_same_rows, run_reference_sql
from tests.made_up import frame, make_reply, settings

PADDLE_CHANGE_TIME = datetime(2025, 3, 17, tzinfo=timezone.utc)
ONE_MICROSECOND = timedelta(microseconds=1)


def build_round_for_paddle_size(
    width: int, height: int, match_id: int
) -> dict[str, list[dict]]:
    """Build a round that is valid only for the given paddle size. The return just touches the paddle's edge."""
    max_paddle_x = 200 - width
    ball_x = 200 - width // 2 - 5
    serve_state = {
        "ball_x": ball_x,
        "ball_y": 70 + height,
        "serving_side": "2P",
        "platform_2p_x": max_paddle_x,
    }
    return_state = serve_state | {
        "ball_x": 118,
        "ball_y": 405,
        "platform_1p_x": 120 - width,
    }
    rows = [
        frame(0, frame=9, status="GAME_1P_WIN", ball_y=50),
        frame(1, **serve_state, ball_served=False, ball_vx=0, ball_vy=0),
        frame(2, **serve_state),
        frame(5, **serve_state | {"platform_2p_x": 150}),
        frame(6, **serve_state | {"platform_2p_x": min(155, max_paddle_x)}),
        frame(10, **return_state),
        frame(11, **return_state, ball_vy=-7),
        frame(
            20,
            **serve_state | {"ball_y": 440},
            status="GAME_ALIVE" if height > 20 else "GAME_2P_WIN",
        ),
    ]
    return {
        "frames": [row | {"match_id": match_id} for row in rows],
        "actions": [make_reply(5, "2P", "MOVE_RIGHT", match_id=match_id)],
    }


@pytest.fixture
def mixed_logs(logs):
    """Write four matches: 1 and 2 use the release for their date, 3 has no date, and 4 uses the new release early."""
    matches = [
        build_round_for_paddle_size(50, 30, 1),
        build_round_for_paddle_size(40, 10, 2),
        build_round_for_paddle_size(50, 30, 3),
        build_round_for_paddle_size(40, 10, 4),
    ]
    start_times = {
        1: PADDLE_CHANGE_TIME - ONE_MICROSECOND,
        2: PADDLE_CHANGE_TIME,
        4: PADDLE_CHANGE_TIME - ONE_MICROSECOND,
    }
    return logs(
        **{
            name: [row for match in matches for row in match[name]]
            for name in ("frames", "actions")
        },
        match_settings=[
            settings(match_id, started_at=start_time)
            for match_id, start_time in start_times.items()
        ],
    )


def test_paddle_size_is_valid_only_in_its_effective_period(
    at_scale, mixed_logs, tmp_path
):
    summary = events.audit_by_rule_version(
        at_scale, mixed_logs, str(tmp_path)
    ).collect()

    assert len(summary) == 24
    slice_checks = {
        row.match_id: (row.rule_version, row.checked)
        for row in summary
        if row.rule_name == "slice"
    }
    assert slice_checks == {
        1: ("earlier", 1),
        2: ("current", 1),
        3: ("current", 0),
        4: ("earlier", 1),
    }
    assert sorted(read_published(at_scale, f"{tmp_path}/violations").collect()) == [
        (match_id, *violation, version)
        for match_id, version in ((3, "current"), (4, "earlier"))
        for violation in ((2, "serve", None), (6, "paddle", "2P"), (20, "status", None))
    ]


def test_infers_release_from_frames_regardless_of_date(at_scale, mixed_logs):
    assert sorted(events.identify_rule_versions(at_scale, mixed_logs).collect()) == [
        (1, 20, 30, None, 420, 70, None, None, "earlier", "earlier", False, ""),
        (2, 15, 10, None, 420, 70, 5, None, "current", "current", False, ""),
        (3, 20, 30, None, 420, 70, None, None, "current", "earlier", True, ""),
        (4, 15, 10, None, 420, 70, 5, None, "earlier", "current", True, ""),
    ]


def test_misdated_matches_have_no_violations_under_inferred_release(
    at_scale, mixed_logs
):
    summary = events.audit_by_played_version(at_scale, mixed_logs).collect()
    slice_checks = {
        row.match_id: (row.rule_version, row.checked)
        for row in summary
        if row.rule_name == "slice"
    }
    assert slice_checks == {
        1: ("earlier", 1),
        2: ("current", 1),
        3: ("earlier", 1),
        4: ("current", 1),
    }
    assert len(summary) == 24 and not any(row.violations for row in summary)


def test_current_release_logs_match_unversioned_audit_regardless_of_date(
    spark, small_logs
):
    audit_df = events.audit_by_played_version(spark, small_logs).where(
        "rule_version = 'current'"
    )
    assert_same_rows(
        audit_df.drop("rule_version").toArrow(),
        run_reference_sql(small_logs, "audit_game_rules"),
    )


def test_release_inference_falls_back_to_date_and_ignores_outliers_and_duplicates(
    spark, logs
):
    def make_pre_serve_frames(match_id: int, *offsets: int) -> list[dict]:
        pre_serve_state = {"match_id": match_id, "ball_served": False, "ball_y": 410}
        return [
            frame(seq, **pre_serve_state, ball_x=80 + offset)
            for seq, offset in enumerate(offsets)
        ]

    high_speed_frames = [
        frame(seq, match_id=4, platform_2p_x=8 * seq, blocker_x=6 * seq)
        for seq in range(4)
    ]
    data = logs(
        frames=[
            frame(0),
            *make_pre_serve_frames(2, 20) * 5,
            *make_pre_serve_frames(2, 20, 15, 15, -(2**31)),
            *make_pre_serve_frames(3, 33),
            *high_speed_frames,
        ],
        match_settings=[
            settings(match_id, started_at=PADDLE_CHANGE_TIME - ONE_MICROSECOND)
            for match_id in (1, 2, 3)
        ],
    )
    assert [
        row[-3:] for row in sorted(events.identify_rule_versions(spark, data).collect())
    ] == [
        ("earlier", False, ""),
        ("current", True, ""),
        ("earlier", False, "centred_ball_offset"),
        ("current", False, "paddle_speed,blocker_speed"),
    ]


def test_rule_book_with_only_current_rules_matches_unversioned_audit(
    spark, messy_logs, tmp_path
):
    (tmp_path / "rules.csv").write_text(
        "rule_version,effective_from\nonly,2030-01-01\n"
    )
    audit_df = events.audit_by_rule_version(
        spark, messy_logs, rules_table=f"{tmp_path}/rules.csv"
    )
    unversioned_df = audit_df.where("rule_version = 'only'").drop("rule_version")
    assert_same_rows(
        unversioned_df.toArrow(), run_reference_sql(messy_logs, "audit_game_rules")
    )


def test_status_landing_and_command_use_custom_rules_table(spark, logs, tmp_path):
    (tmp_path / "rules.csv").write_text(
        "effective_from,rule_version,court_width,paddle_y_1p,paddle_width,draw_speed\n"
        "2025-03-18T02:00:00+02:00,slow,,,,4\n"
        ",narrow,150,400,,\n"
        "2025-03-17,broad,,,101,\n"
    )
    start_times = [
        PADDLE_CHANGE_TIME - ONE_MICROSECOND,
        PADDLE_CHANGE_TIME,
        PADDLE_CHANGE_TIME + timedelta(days=1) - ONE_MICROSECOND,
        PADDLE_CHANGE_TIME + timedelta(days=1),
    ]
    in_flight_state = {
        "ball_x": 60,
        "ball_y": 300,
        "ball_vx": 5,
        "ball_vy": 5,
        "platform_1p_x": 130,
    }
    data = logs(
        frames=[
            frame(0, match_id=match_id, **in_flight_state) for match_id in range(4)
        ],
        match_settings=[
            settings(match_id, started_at=start_time)
            for match_id, start_time in enumerate(start_times)
        ],
    )
    labelled_df = datasets.label_by_rule_version(
        spark, data, rules_table=f"{tmp_path}/rules.csv"
    ).where("side = '1P'")
    assert [row[3:] for row in sorted(labelled_df.collect())] == [
        ("narrow", "GAME_ALIVE", 140, "MOVE_LEFT"),
        ("broad", "GAME_ALIVE", 180, "NONE"),
        ("broad", "GAME_ALIVE", 180, "NONE"),
        ("slow", "GAME_DRAW", 180, "RESET"),
    ]


def test_speeds_and_periods_can_vary_by_release(spark, logs, tmp_path):
    overrides = {"paddle_speed": 3, "blocker_speed": 2, "speedup_period": 2}
    versions = [
        ("old", None, *overrides.values()),
        ("new", PADDLE_CHANGE_TIME, None, None, None),
    ]
    spark.createDataFrame(
        versions, ["rule_version", "effective_from", *overrides]
    ).write.parquet(f"{tmp_path}/rules")
    steps = [
        {"platform_1p_x": 3 * seq, "blocker_x": 2 * seq, "ball_vy": 7 + seq // 2}
        for seq in range(4)
    ]
    data = logs(
        frames=[
            frame(seq, match_id=match_id, **step)
            for seq, step in enumerate(steps)
            for match_id in (1, 2)
        ],
        actions=[
            make_reply(0, "1P", "MOVE_RIGHT", match_id=match_id) for match_id in (1, 2)
        ],
        match_settings=[
            settings(1, difficulty="HARD"),
            settings(2, difficulty="HARD", started_at=PADDLE_CHANGE_TIME),
        ],
    )
    audit_df = events.audit_by_rule_version(
        spark, data, rules_table=f"{tmp_path}/rules"
    )
    rows = (
        audit_df.where("rule_name IN ('blocker', 'paddle', 'speedup')")
        .orderBy("match_id", "rule_name")
        .collect()
    )
    assert [row[3:5] for row in rows] == [
        (2, 0),
        (1, 0),
        (1, 0),
        (2, 2),
        (1, 1),
        (0, 0),
    ]


def test_values_unchanged_across_releases_remain_constants():
    game_rules = RuleBook(
        [
            Release("a", None, Rules(paddle_width=50)),
            Release("b", PADDLE_CHANGE_TIME, Rules()),
        ]
    ).rules()
    assert [
        name for name, value in vars(game_rules).items() if not isinstance(value, int)
    ] == ["paddle_width"]


@pytest.mark.parametrize(
    "text, complaint",
    [
        ("rule_version,effective_from\n", "at least one"),
        (
            "rule_version,effective_from\na,2025-01-01\nb,2025-01-01T00:00:00Z\n",
            "of its own",
        ),
        ("rule_version,effective_from,padle_width\na,,50\n", "padle_width"),
        (
            "rule_version,effective_from,speedup_period\na,,0\n",
            "speedup_period must be at least 1",
        ),
    ],
)
def test_rejects_invalid_rules_table(spark, tmp_path, text, complaint):
    (tmp_path / "rules.csv").write_text(text)
    with pytest.raises(ValueError, match=complaint):
        RuleBook.read(spark, f"{tmp_path}/rules.csv")
