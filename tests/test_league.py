"""Tests that compare agent ratings and connected components with brute-force reference implementations."""

from collections import defaultdict

import numpy as np
import pytest

from rallylab.plans import league
from tests import made_up
from tests.comparison import run_reference_sql

# Synthetic results: an unbeaten agent, a lopsided chain, a disconnected pair, self-play and a null opponent.
EDGE_CASE_RESULTS = [
    *[("unbeaten", "rule", 3, 0)] * 40,
    *[
        (f"link {i}", f"link {i + 1}", 3, score)
        for i in range(7)
        for score in (0, 1, 3)
    ],
    ("link 7", "rule", 0, 3),
    *[("\U0001f3d3", "Ａ", 3, 1)] * 5,
    ("lonely", "lonely", 3, 0),
    ("lonely", None, 3, 0),
]


@pytest.fixture(params=["sample", "odd at scale"])
def case(request, logs, spark, at_scale, sample_logs):
    return (
        (spark, sample_logs)
        if request.param == "sample"
        else (at_scale, logs(**made_up.make_league_tables(EDGE_CASE_RESULTS)))
    )


def load_head_to_head_results(data_dir: str) -> list[dict]:
    points_expr = "(sign(score - opponent_score) + 1) / 2 AS earned"
    query = f"SELECT agent, opponent, play_date, {points_expr} FROM result WHERE agent <> opponent ORDER BY play_date"
    return run_reference_sql(data_dir, "agent_results", query).to_pylist()


def reference_strengths(games: list[dict]) -> dict[str, float]:
    """Fit Bradley-Terry strengths using damped Newton iterations on the dense system."""
    names = sorted({game["agent"] for game in games})
    index = {name: i for i, name in enumerate(names)}
    game_counts = np.zeros((len(names), len(names)))
    points = np.ones(len(names))
    log_strengths = np.zeros(len(names))
    for game in games:
        game_counts[index[game["agent"]], index[game["opponent"]]] += 1
        points[index[game["agent"]]] += game["earned"]
    for _ in range(80):
        win_prob = 1 / (1 + np.exp(log_strengths - log_strengths[:, None]))
        virtual_win_prob = 1 / (1 + np.exp(-log_strengths))
        weights = game_counts * win_prob * (1 - win_prob)
        hessian = (
            np.diag(weights.sum(axis=1) + 2 * virtual_win_prob * (1 - virtual_win_prob))
            - weights
        )
        log_strengths += (
            np.linalg.solve(
                hessian,
                points - (game_counts * win_prob).sum(axis=1) - 2 * virtual_win_prob,
            )
            / 2
        )
    return dict(zip(names, np.exp(log_strengths)))


def test_strengths_match_reference_within_one_percent(case):
    games = load_head_to_head_results(case[1])
    ratings = league.agent_strength_ratings(*case).collect()
    assert {row.agent: row.strength for row in ratings} == pytest.approx(
        reference_strengths(games), rel=0.01
    )
    for row in ratings:
        points = [game["earned"] for game in games if game["agent"] == row.agent]
        assert (row.played, row.points) == (len(points), sum(points))


def test_daily_elo_matches_sequential_reference(case):
    games_by_day = defaultdict(list)
    for game in load_head_to_head_results(case[1]):
        games_by_day[game["play_date"]].append(game)
    ratings = defaultdict(lambda: 1500.0)
    expected = {}
    for day, games in games_by_day.items():
        residuals = defaultdict(list)
        for game in games:
            expected_score = 1 / (
                1 + 10 ** ((ratings[game["opponent"]] - ratings[game["agent"]]) / 400)
            )
            residuals[game["agent"]].append(game["earned"] - expected_score)
        for agent, values in residuals.items():
            expected[agent, day] = pytest.approx(
                (len(values), ratings[agent], ratings[agent] + 32 * np.mean(values)),
                rel=1e-12,
            )
            ratings[agent] += 32 * np.mean(values)
    rows = league.daily_elo_ratings(*case).collect()
    assert len(rows) == len(expected)
    assert {row[:2]: row[2:] for row in rows} == expected


def test_connected_components_match_breadth_first_search(case):
    adjacency = defaultdict(set)
    for game in load_head_to_head_results(case[1]):
        adjacency[game["agent"]].add(game["opponent"])

    def compute_distances(start: str) -> dict[str, int]:
        visited, queue = {start: 0}, [start]
        for agent in queue:
            for neighbor in adjacency[agent] - visited.keys():
                visited[neighbor] = visited[agent] + 1
                queue.append(neighbor)
        return visited

    distances_by_agent = {agent: compute_distances(agent) for agent in adjacency}
    expected = [
        (
            agent,
            len(adjacency[agent]),
            min(distances),
            len(distances),
            distances.get("rule"),
        )
        for agent, distances in distances_by_agent.items()
    ]
    assert sorted(
        map(tuple, league.comparable_agent_groups(*case).collect())
    ) == sorted(expected)


def test_long_chain_forms_one_connected_component(spark, logs):
    names = ["rule", *[f"step {i}" for i in range(1, 700)]]
    chain_tables = made_up.make_league_tables(
        [(winner, loser, 3, 0) for winner, loser in zip(names, names[1:])]
    )
    rows = league.comparable_agent_groups(spark, logs(**chain_tables)).collect()
    assert {row.agent: row[2:] for row in rows} == {
        name: ("rule", 700, hops) for hops, name in enumerate(names)
    }


def test_leaderboard_ranks_long_winning_record_above_single_win(spark, logs):
    results = (
        [("steady", "other", 3, 0)] * 16
        + [("steady", "other", 0, 3)] * 4
        + [("lucky", "other", 3, 0)]
    )
    leaderboard_df = league.agent_leaderboard(
        spark, logs(**made_up.make_league_tables(results)), places=2
    )
    assert sorted((row.place, row.agent) for row in leaderboard_df.collect()) == [
        (1, "steady"),
        (2, "lucky"),
    ]
