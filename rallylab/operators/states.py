"""Game state analysis: ball position heatmaps, distinct state counts and state values."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rallylab import rules
from rallylab.functions.clock import utc_date
from rallylab.functions.court import is_live, vertical_speed
from rallylab.functions.numbers import floor_to_multiple
from rallylab.operators.examples import (
    FEATURES,
    build_frame_features,
    filter_live_frames,
)
from rallylab.operators.graphs import Graph
from rallylab.operators.rounds import steps
from rallylab.operators.sequences import deduplicate_by_seq
from rallylab.operators.settings import with_settings
from rallylab.workspace import IterationCheckpointer

HEATMAP_CELL = 10
STATE_CELL = 40
DISCOUNT = 0.9
_HLL_LG_CONFIG_K = 14
_ITERATIONS_PER_WRITE = 4


def heatmap(frames: DataFrame, settings: DataFrame) -> DataFrame:
    """Count frames and matches per difficulty and court cell while the ball is in flight."""
    is_on_court = F.col("ball_x").between(0, rules.COURT_WIDTH - 1) & F.col(
        "ball_y"
    ).between(0, rules.COURT_HEIGHT - 1)
    in_flight_df = deduplicate_by_seq(
        frames.where(is_live() & F.col("ball_served") & is_on_court),
        "ball_x",
        "ball_y",
        "ball_vy",
    )
    cell_cols = [
        floor_to_multiple(F.col(f"ball_{axis}"), HEATMAP_CELL).alias(f"cell_{axis}")
        for axis in "xy"
    ]
    per_match_df = in_flight_df.groupBy("match_id", *cell_cols).agg(
        F.count("*").alias("frames"), F.sum(vertical_speed()).alias("speed")
    )
    frame_count = F.sum("frames")
    return (
        with_settings(per_match_df, settings, "difficulty")
        .groupBy("difficulty", "cell_x", "cell_y")
        .agg(
            frame_count.alias("frame_count"),
            F.count("*").alias("match_count"),
            (
                frame_count / F.sum(frame_count).over(Window.partitionBy("difficulty"))
            ).alias("share"),
            (F.sum("speed") / frame_count).alias("mean_speed"),
        )
    )


def distinct_states(frames: DataFrame, settings: DataFrame) -> DataFrame:
    """Count examples per side and day, and estimate the daily and cumulative number of distinct states.

    The estimates come from mergeable HyperLogLog sketches with a standard error below 1 percent.
    """
    timestamped_df = filter_live_frames(frames).where(F.col("ts").isNotNull())
    state_hash = F.xxhash64(*[name for name in FEATURES if name != "pred_landing_x"])
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("side").orderBy("play_date")
    )
    return (
        build_frame_features(
            timestamped_df, settings, utc_date("ts").alias("play_date")
        )
        .groupBy("side", "play_date")
        .agg(
            F.count("*").alias("examples"),
            F.hll_sketch_agg(state_hash, _HLL_LG_CONFIG_K).alias("sketch"),
        )
        .withColumns(
            {
                "states_today": F.hll_sketch_estimate("sketch"),
                "states_so_far": F.hll_sketch_estimate(cumulative_sketch),
            }
        )
        .drop("sketch")
    )


def _discretized_state() -> Column:
    source_cols = {
        "ball_col": "ball_x",
        "ball_row": "ball_y",
        "paddle_1p_col": "platform_1p_x",
        "paddle_2p_col": "platform_2p_x",
    }
    return F.struct(
        *[
            F.floor(F.col(source) / STATE_CELL).cast("int").alias(name)
            for name, source in source_cols.items()
        ],
        (F.col("ball_vx") > 0).alias("rightward"),
        (F.col("ball_vy") > 0).alias("downward"),
    )


def _transition_graph(frames: DataFrame) -> Graph:
    """Build the state transition graph, where ``onward`` counts live transitions from one state to another.

    Per-state totals are stored on a self-loop so that each iteration needs only one join and aggregation:
    the number of ``transitions``, their total ``reward``, and the number of live self-transitions (``stay``).
    """
    reward = (
        F.when(F.col("status") == rules.WIN["1P"], 0.5)
        .when(F.col("status") == rules.WIN["2P"], -0.5)
        .otherwise(0.0)
    )
    transition_counts_df = (
        steps(
            frames,
            "ball_served",
            _discretized_state().alias("state"),
            reward.alias("reward"),
        )
        .where("prev_ball_served")
        .groupBy(F.col("prev_state").alias("src"), "state")
        .agg(
            F.count("*").alias("transitions"),
            F.count_if("live").alias("live"),
            F.sum("reward").alias("reward"),
        )
    )
    is_self_loop = F.col("dst") == F.col("src")
    is_next_state = F.col("dst") == F.col("state")
    return Graph(
        transition_counts_df.withColumn(
            "dst", F.explode(F.array_distinct(F.array("src", "state")))
        )
        .groupBy("src", "dst")
        .agg(
            *[
                F.sum(F.when(is_self_loop, F.col(name))).alias(name)
                for name in ("transitions", "reward")
            ],
            F.sum(
                F.when(is_self_loop & is_next_state, F.col("live")).otherwise(0)
            ).alias("stay"),
            F.sum(F.when(~is_self_loop, F.col("live")).otherwise(0)).alias("onward"),
        )
    )


def state_values(frames: DataFrame, tolerance: float = 0.008) -> DataFrame:
    """Estimate the value of each discretized state for 1P, from 0 to 1, within the relative ``tolerance``.

    A state's advantage (its value minus 0.5) is the mean over its transitions of +0.5 if 1P wins the round, -0.5 if
    2P wins, or otherwise the discounted advantage of the next state. This is solved by value iteration on the
    transition counts. Most transitions are self-transitions; solving those in closed form halves the iterations.
    """
    graph = _transition_graph(frames)
    is_self_loop = F.col("transitions").isNotNull()
    states_df = graph.edges.where(is_self_loop).select(
        F.col("src").alias("node"), "transitions", F.lit(0.0).alias("value")
    )
    denominator = F.sum("transitions") - DISCOUNT * F.sum("stay")
    update_exprs = [
        F.sum("transitions").alias("transitions"),
        (
            (F.sum("reward") + DISCOUNT * F.sum(F.col("onward") * F.col("dst_value")))
            / denominator
        ).alias("value"),
        (DISCOUNT * F.sum("onward") / denominator).alias("reliance"),
        F.max(F.when(is_self_loop, F.col("dst_value"))).alias("before"),
    ]
    # The update is a contraction, so the error is at most max_delta / (1 - DISCOUNT). Each state's bound is scaled
    # by its "reliance", the discounted weight it gives to other states.
    max_delta = F.max(F.abs(F.col("value") - F.col("before")))
    sensitivity = F.max(
        F.when(
            F.col("reliance") > 0, F.col("reliance") / (F.col("value") + 0.5)
        ).otherwise(0.0)
    )
    converged = graph.is_empty
    checkpointer = IterationCheckpointer()
    while not converged:
        for _ in range(_ITERATIONS_PER_WRITE):
            states_df = (
                graph.attach(states_df, "dst")
                .groupBy(F.col("src").alias("node"))
                .agg(*update_exprs)
            )
        states_df = checkpointer.advance(states_df)
        converged = (
            states_df.agg(sensitivity * max_delta / (1 - DISCOUNT)).first()[0]
            <= tolerance
        )
    return states_df.select(
        "node.*", "transitions", (F.col("value") + 0.5).alias("value_1p")
    )
