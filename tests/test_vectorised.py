"""Tests for policies defined as Spark column expressions or as vectorised pandas UDFs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rallylab.functions.commands import rule_command
from rallylab.operators import vectorised
from rallylab.plans import datasets
from rallylab.sources.catalog import read_table
from tests.made_up import frame, make_reply, settings

UNSERVED_BALL = {"ball_served": False, "ball_vx": 0, "ball_vy": 0}


@pytest.mark.parametrize(
    "job", [datasets.label_with_column_policy, datasets.label_with_batch_policy]
)
def test_column_and_batch_policies_match_baseline_commands(spark, logs, job):
    cases = [
        (UNSERVED_BALL | {"ball_x": 95}, "SERVE_TO_LEFT", "NONE"),
        (
            UNSERVED_BALL | {"ball_x": 94, "serving_side": "2P"},
            "NONE",
            "SERVE_TO_RIGHT",
        ),
        ({"ball_x": 95, "ball_vx": 0, "platform_2p_x": 81}, "NONE", "MOVE_LEFT"),
        ({"ball_x": 105, "ball_vx": 0, "platform_1p_x": 79}, "MOVE_RIGHT", "NONE"),
        ({"status": "GAME_DRAW"}, "RESET", "RESET"),
    ]
    rows = job(
        spark,
        logs(
            frames=[
                frame(seq, **overrides) for seq, (overrides, *_) in enumerate(cases)
            ]
            * 2
        ),
    ).collect()
    assert [row.action for row in sorted(rows)] == [
        action for _, *actions in cases for action in actions
    ]


def test_column_policy_avoids_python_udf_and_prunes_unused_columns(
    spark, small_logs, capsys
):
    frames_df = read_table(spark, small_logs, "frames")
    vectorised.apply_policy(frames_df, rule_command()).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "Python" not in plan
        and "blocker_x" not in plan
        and plan.count(") Exchange") == 1
    )

    vectorised.apply_policy(
        frames_df, vectorised.as_pandas_udf(vectorised.BatchBaseline)
    ).explain("formatted")
    assert capsys.readouterr().out.count(") ArrowEvalPython") == 1


def test_batch_policy_is_instantiated_once_per_task_and_labels_training_data(
    spark, logs, tmp_path
):
    class ServeOnSecondBatchPolicy:
        inputs = ("side",)

        def __init__(self):
            self.batches = 0

        def __call__(self, states):
            self.batches += 1
            assert list(states) == ["side"]
            return np.where(
                (states["side"] == "2P") & (self.batches == 2), "SERVE_TO_LEFT", None
            )

    session = spark.newSession()
    data_dir = logs(frames=[frame(seq) for seq in range(6)])
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    datasets.label_with_batch_policy(
        session, data_dir, str(tmp_path), ServeOnSecondBatchPolicy
    )
    examples = datasets.collect_training_data(
        spark, data_dir, commands_dir=str(tmp_path)
    ).collect()
    assert len(examples) == 12
    assert sorted((row.seq, row.side) for row in examples if row.action != "NONE") == [
        (2, "2P"),
        (3, "2P"),
    ]


def test_duplicate_frames_yield_one_command_per_side_with_random_policy(spark, logs):
    frames_df = read_table(spark, logs(frames=[frame(0)] * 50), "frames")
    random_policy = F.when(F.rand(1) < 0.5, "MOVE_LEFT").otherwise("MOVE_RIGHT")
    assert vectorised.apply_policy(frames_df, random_policy).count() == 2


def test_closest_simple_policy_identifies_ball_following_agent(spark, logs):
    moves = {
        80: "MOVE_LEFT",
        94: "MOVE_LEFT",
        96: "NONE",
        105: "NONE",
        106: "MOVE_RIGHT",
    }
    data_dir = logs(
        frames=[frame(x, ball_x=x) for x in moves],
        actions=[
            make_reply(x, side, move)
            for x in moves
            for side, move in (("1P", moves[x]), ("2P", "made-up noise"))
        ],
        match_settings=[settings()],
    )
    closest_policies = sorted(
        datasets.closest_simple_policy(spark, data_dir).where("closest").collect()
    )
    assert closest_policies == [
        ("rf", "follow_ball_5", 5, 5, 1.0, True),
        ("rule", "stand_still", 5, 5, 1.0, True),
    ]
