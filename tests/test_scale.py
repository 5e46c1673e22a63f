"""Scalability tests: skewed matches are spread across partitions, and scans prune columns and push down filters."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from rallylab.operators import rounds, sequences
from rallylab.operators.graphs import Graph
from rallylab.operators.relational import join_lookup
from rallylab.operators.settings import with_settings_skew_safe
from rallylab.plans import events, league, matches, rallies
from rallylab.sources.catalog import read_tables
from tests.made_up import frame, settings


def largest_task_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture
def uncoalesced(spark):
    """Return a session with automatic broadcast joins and adaptive query execution disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set(sequences.BLOCK_BITS_SETTING, "7")
    return session


def test_long_single_round_match_is_spread_across_partitions(uncoalesced, logs):
    data = logs(
        frames=[frame(seq) for seq in range(20_000)], match_settings=[settings()]
    )
    frames_df, settings_df = read_tables(uncoalesced, data, "frames", "match_settings")
    for df in (
        rounds.with_round_numbers(frames_df),
        rounds.with_rounds(
            rounds.steps(frames_df, "ball_x"), frames_df, settings_df, "difficulty"
        ),
        with_settings_skew_safe(
            frames_df, settings_df, "agent_1p", log=frames_df
        ).where("agent_1p = 'rf'"),
        sequences.with_running_aggregates(
            frames_df, ["match_id"], "seq", sums={"total": F.col("ball_x")}
        ).where("total > 0"),
        join_lookup(frames_df, settings_df, ["match_id"], "seq").where(
            "agent_1p = 'rf'"
        ),
    ):
        assert largest_task_share(df) < 0.4


def test_hub_edges_are_spread_across_partitions(uncoalesced):
    graph = Graph(
        uncoalesced.range(1, 2000).select(
            F.lit(0).cast("long").alias("src"), F.col("id").alias("dst")
        )
    )
    joined_df = graph.attach(
        uncoalesced.range(2000).select(
            F.col("id").alias("node"), F.lit(1).alias("value")
        ),
        "src",
    )
    assert joined_df.count() == 1999 and largest_task_share(joined_df) < 0.6


def test_scoring_pushes_down_round_end_filter_and_prunes_columns(
    spark, small_logs, capsys
):
    plan = get_query_plan(matches.round_length_by_settings(spark, small_logs), capsys)
    assert (
        "In(status, [GAME_1P_WIN,GAME_2P_WIN,GAME_DRAW])" in plan
        and "ball_x" not in plan
    )


def test_non_broadcast_settings_join_adds_no_frame_scan(at_scale, small_logs, capsys):
    frames_df, settings_df = read_tables(
        at_scale, small_logs, "frames", "match_settings"
    )

    def get_frame_scan_schemas(*settings_args) -> set[str]:
        plan = get_query_plan(
            rounds.with_rounds(
                rounds.steps(frames_df, "ball_x"), frames_df, *settings_args
            ),
            capsys,
        )
        return {
            line
            for line in plan.splitlines()
            if line.startswith("ReadSchema") and "seq" in line
        }

    assert (
        get_frame_scan_schemas(settings_df, "difficulty") == get_frame_scan_schemas()
        and len(get_frame_scan_schemas()) == 2
    )


@pytest.mark.parametrize("job", [league.agent_leaderboard, rallies.longest_rallies])
def test_rankings_apply_partial_limit_before_shuffle(at_scale, small_logs, capsys, job):
    assert ", Partial" in get_query_plan(job(at_scale, small_logs), capsys)


@pytest.mark.parametrize(
    "job", [events.serve_events, events.paddle_motion, events.audit_bounce_positions]
)
def test_event_plans_avoid_python_udfs_and_use_equi_joins(
    at_scale, small_logs, capsys, job
):
    plan = get_query_plan(job(at_scale, small_logs), capsys)
    assert not [
        operator
        for operator in ("Python", "Cartesian", "NestedLoop", "Broadcast")
        if operator in plan
    ]


def test_run_length_encoding_matches_reference(spark):
    rng = random.Random(0)
    values = {seq: rng.choice("aaab") for seq in range(-200, 200) if rng.random() < 0.9}
    values |= dict.fromkeys(
        [
            *range(256, 320),
            *range(320, 383),
            *range(385, 448),
            448,
            *range(450, 512),
            2**63 - 1,
        ],
        "a",
    )
    log_df = spark.createDataFrame(
        [(1, *item) for item in values.items()] * 2,
        "match_id long, seq long, value string",
    )

    indexed_seqs = enumerate(sorted(values))
    runs = groupby(
        indexed_seqs, lambda item: (item[1] - item[0], item[1] // 64, values[item[1]])
    )
    expected = [
        (seqs[0], seqs[-1]) for seqs in ([seq for _, seq in run] for _, run in runs)
    ]
    assert (
        sorted(
            (row.first_seq, row.last_seq)
            for row in sequences.run_length_encode(log_df, "value").collect()
        )
        == expected
    )


def test_running_aggregates_carry_across_blocks(at_scale):
    rng = random.Random(0)
    positions = sorted(rng.sample(range(-300, 300), 150))
    values = rng.choices(range(-50, 50), k=150)
    df = at_scale.createDataFrame(
        [(1, *row) for row in zip(positions, values)],
        "owner long, place long, value long",
    )
    value_col = F.col("value")

    forward_df = sequences.with_running_aggregates(
        df, ["owner"], "place", sums={"sum": value_col}, maxima={"max": value_col}
    )
    assert [row[3:] for row in sorted(forward_df.collect())] == list(
        zip(accumulate(values), accumulate(values, max))
    )
    reverse_df = sequences.with_running_aggregates(
        df,
        ["owner"],
        sequences.reverse_position("place"),
        minima={"min": value_col},
        inclusive=False,
    )
    assert [row["min"] for row in sorted(reverse_df.collect())] == [
        min(values[i + 1 :], default=None) for i in range(150)
    ]
