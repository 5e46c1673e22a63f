"""Tests for the CLI and the shared workspace directory."""

from types import SimpleNamespace

import pytest

from rallylab import cli, workspace
from rallylab.sources.tables import read_published
from tests.made_up import frame, settings


def test_cli_options_are_passed_to_job(spark, logs, tmp_path, capsys):
    data_dir = logs(
        frames=[frame(9, status="GAME_2P_WIN")],
        match_settings=[settings(game_over_score=1, agent_1p="old", agent_2p="new")],
    )
    cli.main(
        [
            "compare_with_baseline",
            data_dir,
            "--candidate",
            "new",
            "--baseline",
            "old",
            "--out-dir",
            str(tmp_path),
        ]
    )
    assert "duel_win_rate" in capsys.readouterr().out
    (row,) = read_published(spark, f"{tmp_path}/comparison").collect()
    assert (row.duel_wins, row.fewer_misses, row.longer_rounds, row.accepted) == (
        1,
        True,
        False,
        False,
    )


@pytest.mark.parametrize(
    ("arguments", "shown"),
    [
        (["train_side_policies"], "--max-examples"),
        (["label_with_custom_agent"], "MODULE:CLASS"),
    ],
)
def test_help(arguments, shown, capsys):
    with pytest.raises(SystemExit):
        cli.main([*arguments, "--help"])
    assert shown in capsys.readouterr().out


def test_intermediate_results_and_default_outputs_use_shared_dir(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert workspace.run_folder(spark, None).startswith(shared_dir)
    assert shared_dir in workspace.materialize(spark.range(1)).inputFiles()[0]


def test_cluster_without_shared_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
