"""Tests for release-aware event and shot jobs, and for stratified release comparison. All data is synthetic."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

import pytest

from rallylab.cli import get_jobs
from rallylab.operators.release_effects import compare_releases
from rallylab.operators.releases import SAMPLE_RULE_BOOK, Release, RuleBook
from rallylab.rules import Rules
from tests.made_up import frame, settings

RELEASE_TIME = datetime(2025, 3, 17, tzinfo=timezone.utc)
STRATA_SCHEMA = "difficulty string, agent string, speed int, release int, missed bigint, returned bigint"

# Job name -> (selected columns, expected rows) for identical frames under the old (match 1) and new (match 2) rules.
EXPECTED = {
    "serve_events": ("match_id position_ok", [(1, True), (2, False)]),
    "blocker_motion": ("match_id ok", [(1, True), (1, True), (2, False), (2, False)]),
    "speedup_events": ("match_id frame ok", [(1, 51, True)]),
    "contact_events": ("match_id seq hit_object", [(1, 3, "2P")]),
    "classify_slices": ("match_id slice_kind ok", [(1, "BOOST", True)]),
    "audit_bounce_positions": (
        "match_id surface expected_y verdict",
        [(1, "2P", 100, "OK")],
    ),
    "audit_free_flight": ("match_id seq", [(1, 2), (2, 2), (2, 3)]),
    "rally_shots": (
        "match_id shot_no shot_result",
        [(1, 1, "RETURNED"), (1, 2, "WON"), (2, 1, "LOST")],
    ),
    "return_rate_by_speed": (
        "agent missed mean_miss_distance",
        [("rf", 1, 50.0), ("rule", 0, None)],
    ),
    "slice_effectiveness": ("slice_kind shots won", [("BOOST", 1, 1)]),
    "serve_advantage": ("rounds receiver_wins", [(2, 2)]),
    "blocker_impact": ("agent shots clear_won", [("rf", 2, 0), ("rule", 1, 1)]),
    "longest_rallies": ("match_id return_count", [(1, 1), (2, 0)]),
    "reaction_delays": ("agent shots", [("rf", 1), ("rule", 2)]),
    "compare_rule_versions": (
        "rule_version faced miss_rate verdict",
        [("old", 2, 0.5, None)],
    ),
}


def make_legacy_round(match_id: int) -> list[dict]:
    """Build a round with a wide-paddle serve, a ball position jump, a return that needs a tall paddle, and a miss."""
    rows = [
        frame(0, ball_x=100, ball_y=410, ball_vx=0, ball_vy=0, ball_served=False),
        frame(1, ball_x=100, ball_y=410, ball_vy=-7),
        frame(2, ball_y=104, ball_vy=-7, platform_1p_x=0),
        frame(3, ball_x=102, ball_y=100, ball_vx=8, platform_2p_x=85),
        frame(51, ball_x=150, ball_y=460, ball_vy=8, status="GAME_2P_WIN"),
    ]
    return [
        row | {"match_id": match_id, "blocker_x": 2 * row["seq"], "blocker_y": 240}
        for row in rows
    ]


def test_jobs_apply_release_in_effect_at_match_start(at_scale, logs, tmp_path):
    (tmp_path / "rules.csv").write_text(
        "rule_version,effective_from,paddle_width,paddle_height,slice_boost,blocker_speed,speedup_period\n"
        "old,,50,30,1,2,50\nnew,2025-03-17,,,,,\n"
    )
    data = logs(
        frames=make_legacy_round(1) + make_legacy_round(2),
        match_settings=[
            settings(1, difficulty="HARD"),
            settings(2, difficulty="HARD", started_at=RELEASE_TIME),
        ],
    )

    def run_job(name: str) -> list[tuple]:
        result_df = get_jobs()[name](
            at_scale, data, rules_table=f"{tmp_path}/rules.csv"
        )
        return sorted(
            map(tuple, result_df.select(*EXPECTED[name][0].split()).collect())
        )

    with ThreadPoolExecutor(6) as pool:
        assert dict(zip(EXPECTED, pool.map(run_job, EXPECTED))) == {
            name: rows for name, (_, rows) in EXPECTED.items()
        }


def test_detects_harder_release_when_stronger_agents_lower_overall_miss_rate(spark):
    counts = [
        ("weak", 0, 500, 500),
        ("weak", 1, 75, 25),
        ("strong", 0, 5, 95),
        ("strong", 1, 150, 950),
    ]
    strata_df = spark.createDataFrame(
        [("EASY", agent, 7, *rest) for agent, *rest in counts], STRATA_SCHEMA
    )
    current, earlier = (
        compare_releases(strata_df, SAMPLE_RULE_BOOK).orderBy("rule_version").collect()
    )
    assert current.miss_rate < earlier.miss_rate / 2
    assert (current.odds_ratio, current.verdict, earlier.verdict) == (
        pytest.approx(3),
        "HARDER",
        None,
    )


def test_single_stratum_matches_crude_odds_ratio_confidence_interval(spark):
    strata_df = spark.createDataFrame(
        [("EASY", "rf", 7, 0, 30, 40), ("EASY", "rf", 7, 1, 10, 60)], STRATA_SCHEMA
    )
    row = (
        compare_releases(strata_df, SAMPLE_RULE_BOOK)
        .where("rule_version = 'current'")
        .first()
    )
    odds_ratio = (10 / 60) / (30 / 40)
    error_factor = math.exp(1.959964 * math.sqrt(1 / 10 + 1 / 60 + 1 / 30 + 1 / 40))
    assert (
        row[-4:-1]
        == pytest.approx(
            (odds_ratio, odds_ratio / error_factor, odds_ratio * error_factor)
        )
        and row.verdict == "EASIER"
    )


def test_odds_ratio_is_null_across_skipped_release_or_without_misses(spark):
    rule_book = RuleBook(
        [
            *SAMPLE_RULE_BOOK.releases,
            Release("next", RELEASE_TIME.replace(year=2026), Rules()),
        ]
    )
    counts = [
        ("EASY", 0, 3, 4),
        ("EASY", 2, 1, 6),
        ("HARD", 1, 0, 4),
        ("HARD", 2, 0, 6),
    ]
    strata_df = spark.createDataFrame(
        [(difficulty, "rf", 7, *rest) for difficulty, *rest in counts], STRATA_SCHEMA
    )
    rows = (
        compare_releases(strata_df, rule_book)
        .where("rule_version = 'next'")
        .orderBy("difficulty")
        .collect()
    )
    assert [(row.compared, row.odds_ratio, row.verdict) for row in rows] == [
        (0, None, None),
        (6, None, None),
    ]
