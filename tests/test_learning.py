"""Tests for outcome models, clustering and anomaly detection, using held-out data and synthetic patterns."""

import random

import numpy as np
import pytest

from rallylab.plans import training
from tests.comparison import run_reference_sql
from tests.made_up import timestamp_at, frame, make_reply, settings


def test_landing_point_model_beats_formula_on_held_out_matches(spark, sample_logs):
    rows = training.learn_landing_point(spark, sample_logs).collect()
    (expected,) = run_reference_sql(
        sample_logs,
        "landed_approaches",
        "SELECT count(*) n, sum(miss * miss) squares FROM result",
    ).to_pylist()
    assert sum(row.examples for row in rows) == expected["n"]
    assert sum(row.examples * row.formula_rmse**2 for row in rows) == pytest.approx(
        expected["squares"]
    )
    assert len(rows) == 4 and all(row.model_rmse < row.formula_rmse for row in rows)


def test_landing_point_model_is_no_worse_than_formula_on_train_split_with_outliers(
    at_scale, messy_logs
):
    train_metrics = (
        training.learn_landing_point(at_scale, messy_logs)
        .where("split = 'train'")
        .collect()
    )
    assert len(train_metrics) == 2 and all(
        row.model_rmse <= row.formula_rmse for row in train_metrics
    )


def test_miss_risk_is_calibrated_and_ranks_held_out_misses_higher(spark, sample_logs):
    risks = training.predict_miss_risk(spark, sample_logs).toPandas()
    train, validation = (
        risks[risks["split"] == split] for split in ("train", "validation")
    )
    assert train.risk.mean() == pytest.approx(train.missed.mean(), abs=0.03)
    assert (
        np.greater.outer(
            validation.risk[validation.missed].values,
            validation.risk[~validation.missed].values,
        ).mean()
        > 0.6
    )


def test_miss_risk_scores_outlier_shots(at_scale, messy_logs):
    query = """
        SELECT DISTINCT match_id, seq, shot_result = 'WON' FROM result JOIN frames USING (match_id, seq)
        WHERE shot_result IN ('RETURNED', 'WON') AND status = 'GAME_ALIVE'"""
    expected = [
        tuple(row.values())
        for row in run_reference_sql(messy_logs, "rally_shots", query).to_pylist()
    ]
    rows = training.predict_miss_risk(at_scale, messy_logs).collect()
    assert sorted((row.match_id, row.seq, row.missed) for row in rows) == sorted(
        expected
    )
    assert all(0 <= row.risk <= 1 for row in rows)


def test_style_clusters_are_a_deterministic_k_means_fixed_point(
    spark, at_scale, sample_logs
):
    agents = (
        training.agent_style_clusters(spark, sample_logs).orderBy("agent").toPandas()
    )
    features = agents[["move_share", "switch_share", "reversal_share"]]
    centroids = features.groupby(agents.style_cluster).mean()
    distances = np.linalg.norm(features.values[:, None] - centroids.values, axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert list(distances.argmin(axis=1)) == list(agents.style_cluster)
    assert agents.distance.values == pytest.approx(distances.min(axis=1))
    assert (
        training.agent_style_clusters(at_scale, sample_logs)
        .orderBy("agent")
        .toPandas()
        .equals(agents)
    )


@pytest.mark.parametrize("habits", [["NONE", "NONE"], ["NONE", "NONE", "MOVE_LEFT"]])
def test_cluster_count_is_capped_at_distinct_points(spark, logs, habits):
    data_dir = logs(
        actions=[
            make_reply(0, "1P", action, match_id=i) for i, action in enumerate(habits)
        ],
        match_settings=[settings(i, agent_1p=f"bot {i}") for i in range(len(habits))],
    )
    rows = training.agent_style_clusters(spark, data_dir).collect()
    assert {(row.style_cluster, row.distance) for row in rows} == {
        (i, 0) for i in range(len(set(habits)))
    }


def test_synthetic_miss_patterns_form_separate_clusters(spark, logs):
    frames = [
        frame(
            seq,
            match_id=match_id,
            ball_x=180,
            platform_1p_x=4 * seq * (match_id % 2),
            status="GAME_2P_WIN" if seq == 30 else "GAME_ALIVE",
        )
        for match_id in range(8)
        for seq in range(31)
    ]
    match_settings = [settings(i, agent_1p=["idle", "slow"][i % 2]) for i in range(8)]
    rows = sorted(
        training.discover_miss_patterns(
            spark, logs(frames=frames, match_settings=match_settings)
        ).collect()
    )
    assert [(row.agent, row.description, row.misses, row.lift) for row in rows] == [
        (
            "idle",
            "stood still near a wall: started 165 px away, moved 0, missed by 165",
            4,
            2,
        ),
        (
            "slow",
            "fell short near a wall: started 165 px away, moved 120, missed by 45",
            4,
            2,
        ),
    ]


def test_flags_only_per_agent_outliers_without_rule_violations(spark, logs):
    rng = random.Random(0)
    frames, actions = [], []
    for match_id in range(12):
        has_high_latency = match_id >= 10
        for seq in range(100):
            row = frame(
                seq,
                match_id=match_id,
                ball_y=500 if (match_id, seq) == (11, 50) else 250,
            )
            frames.append(row)
            actions.append(
                make_reply(
                    seq,
                    "1P",
                    "NONE",
                    match_id=match_id,
                    ts=timestamp_at(
                        seq / 60
                        + rng.uniform(0.001, 0.002) * (8 if has_high_latency else 1)
                    ),
                )
            )
    data_dir = logs(
        frames=frames, actions=actions, match_settings=[settings(i) for i in range(12)]
    )
    rows = training.flag_anomalous_matches(spark, data_dir).collect()
    assert len(rows) == 24 and all(row.anomaly_score is not None for row in rows)
    assert [(row.match_id, row.trait) for row in rows if row.flagged] == [
        (10, "log_latency")
    ]


def test_scores_human_players_and_new_agents_but_not_single_frame_matches(spark, logs):
    frames = [
        frame(seq, match_id=i, ts=timestamp_at(seq / (20 if i == 6 else 60)))
        for i in range(8)
        for seq in range(90)
    ]
    key_presses = [
        {"match_id": 0, "seq": seq, "side": "1P", "keymap": "agent", "pressed": []}
        for seq in range(90)
    ]
    match_settings = [
        settings(i, agent_1p=f"new {i}" if i > 5 else "manual", agent_2p=None)
        for i in range(9)
    ]
    data_dir = logs(
        frames=[*frames, frame(0, match_id=8)],
        key_presses=key_presses,
        match_settings=match_settings,
    )
    rows = sorted(training.flag_anomalous_matches(spark, data_dir).collect())
    assert [row.flagged for row in rows] == [False] * 6 + [True, False, None]
    assert (rows[0].replies, rows[1].replies, rows[6].trait) == (90, 0, "frame_pace")
