"""Tests that custom agents receive every frame in order and keep their state per round or per match."""

import re
from rallylab.plans import datasets
from tests.comparison import run_reference_sql
from tests.made_up import frame


def test_sample_agent_matches_reference_implementation(at_scale, messy_logs):
    frames = run_reference_sql(
        messy_logs, "round_frames", "SELECT * FROM result ORDER BY match_id, seq"
    ).to_pylist()
    expected = []
    for side in ("1P", "2P"):
        action = None
        for row in frames:
            prev_action = "NONE" if row["round_start"] else action
            offset = row["ball_x"] - row[f"platform_{side.lower()}_x"] - 15
            if row["status"] != "GAME_ALIVE":
                action = "RESET"
            elif not row["ball_served"]:
                action = "SERVE_TO_LEFT" if row["serving_side"] == side else "NONE"
            elif offset < (0 if prev_action == "MOVE_LEFT" else -10):
                action = "MOVE_LEFT"
            else:
                action = (
                    "MOVE_RIGHT"
                    if offset > (0 if prev_action == "MOVE_RIGHT" else 10)
                    else "NONE"
                )
            expected.append((row["match_id"], row["seq"], side, action))
    assert sorted(
        map(tuple, datasets.label_with_custom_agent(at_scale, messy_logs).collect())
    ) == sorted(expected)


def test_custom_agent_labels_are_used_in_training_data(spark, logs, tmp_path):
    class ServeOnSecondFrameAgent:
        def __init__(self, side):
            self.side = side

        def reset(self):
            self.seen = 0

        def update(self, scene):
            self.seen += 1
            return (
                "SERVE_TO_RIGHT"
                if self.seen == 2 and scene["serving_side"] == self.side
                else None
            )

    data_dir = logs(frames=[frame(seq, frame=seq % 3) for seq in (5, 3, 1, 0, 4, 2, 1)])
    datasets.label_with_custom_agent(
        spark, data_dir, str(tmp_path), agent=ServeOnSecondFrameAgent
    )
    examples = datasets.collect_training_data(
        spark, data_dir, commands_dir=str(tmp_path)
    ).collect()
    assert len(examples) == 12
    assert sorted((row.seq, row.side) for row in examples if row.action != "NONE") == [
        (1, "1P"),
        (4, "1P"),
    ]


def test_custom_keyboard_agent_receives_keys_and_is_recreated_each_round(spark, logs):
    class KeyCountingAgent:
        def __init__(self, side):
            self.keys = 0

        def reset(self):
            """Deliberately a no-op, so only a new instance resets the count."""

        def update(self, scene, keys):
            self.keys += len(keys)
            return f"{self.keys} on {scene['keymap']}"

    pressed_keys = [["a", "b"], None, ["c"], ["d"]]
    key_presses = [
        {
            "match_id": 1,
            "seq": seq,
            "side": "2P",
            "keymap": "local",
            "pressed": pressed_keys[seq],
        }
        for seq in range(4)
    ] * 2
    data_dir = logs(
        frames=[frame(seq, frame=seq % 3) for seq in range(4)], key_presses=key_presses
    )
    rows = sorted(
        datasets.replay_keyboard_agent(spark, data_dir, KeyCountingAgent).collect()
    )
    assert [row.action for row in rows] == [
        "2 on local",
        "2 on local",
        "3 on local",
        "1 on local",
    ]


def test_adaptive_agent_matches_reference_implementation(at_scale, messy_logs):
    frames = run_reference_sql(
        messy_logs, "round_frames", "SELECT * FROM result ORDER BY match_id, seq"
    ).to_pylist()
    expected = []
    for side, loss_status in (("1P", "GAME_2P_WIN"), ("2P", "GAME_1P_WIN")):
        action = aim = serve_order = None
        for row in frames:
            if row["round_start"] and row["round_no"] == 1:
                aim = 0
                serve_order = ["SERVE_TO_LEFT", "SERVE_TO_RIGHT"]
            prev_action = "NONE" if row["round_start"] else action
            offset = row["ball_x"] - row[f"platform_{side.lower()}_x"] - 15
            if row["status"] == loss_status:
                aim = (
                    min(aim + 5, 15)
                    if offset > 0
                    else max(aim - 5, -15) if offset < 0 else aim
                )
                serve_order = (
                    serve_order[::-1] if row["serving_side"] == side else serve_order
                )
            if row["status"] != "GAME_ALIVE":
                action = "RESET"
            elif not row["ball_served"]:
                action = serve_order[0] if row["serving_side"] == side else "NONE"
            elif offset + aim < (0 if prev_action == "MOVE_LEFT" else -10):
                action = "MOVE_LEFT"
            else:
                action = (
                    "MOVE_RIGHT"
                    if offset + aim > (0 if prev_action == "MOVE_RIGHT" else 10)
                    else "NONE"
                )
            expected.append(
                (row["match_id"], row["seq"], side, row["round_no"], action, aim)
            )
    assert {row[-1] for row in expected} == set(range(-15, 16, 5))
    assert sorted(
        map(tuple, datasets.replay_adaptive_agent(at_scale, messy_logs).collect())
    ) == sorted(expected)


def test_match_scoped_agent_is_created_once_and_reset_between_rounds(spark, logs):
    class CallCountingAgent:
        def __init__(self, side):
            self.lengths = [0]

        def reset(self):
            self.lengths.append(0)

        def update(self, scene):
            self.lengths[-1] += 1

    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    session.conf.set("spark.sql.shuffle.partitions", "1")
    data_dir = logs(
        frames=[
            frame(seq, frame=seq % 3, match_id=match_id)
            for seq in (4, 0, 2, 2, 3)
            for match_id in (1, 2)
        ]
    )
    result_df = datasets.replay_adaptive_agent(
        session,
        data_dir,
        agent=CallCountingAgent,
        watch=("lengths array<int>", "aim int"),
    )
    actual = [row[3:] for row in result_df.orderBy("match_id", "side", "seq").collect()]
    assert (
        actual
        == [
            (1, None, [1], None),
            (1, None, [2], None),
            (2, None, [2, 1], None),
            (2, None, [2, 2], None),
        ]
        * 4
    )


def test_key_presses_and_paddle_steps_are_not_broadcast_even_when_small(
    spark, logs, capsys
):
    key_presses = [
        {"match_id": 1, "seq": seq, "side": "2P", "keymap": "local", "pressed": []}
        for seq in range(4)
    ]
    datasets.replay_keyboard_agent(
        spark, logs(frames=[*map(frame, range(4))], key_presses=key_presses)
    ).explain("formatted")
    plan_nodes = capsys.readouterr().out.split("\n\n")[1:]
    assert any("pressed#" in node for node in plan_nodes)
    assert not [
        node
        for node in plan_nodes
        if "BroadcastExchange" in node and ("pressed#" in node or "step_1p#" in node)
    ]
