"""Stateless policies, evaluated as vectorised column expressions rather than frame by frame.

A *policy* is a Column that evaluates to a command. It may reference the frame columns, the acting ``side``, that
side's ``platform_x`` and ``pred_landing_x``, and ``is_server``; unreferenced columns are pruned. A policy built from
native Spark functions runs entirely in the JVM. Use :func:`as_pandas_udf` to wrap Python code, such as a model from
another library, as a policy.
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import ClassVar, Protocol

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rallylab import rules
from rallylab.functions.chunks import chunk_id, in_mask, seq_mask
from rallylab.functions.commands import command, rule_command
from rallylab.functions.court import is_live, predict_landing_x_for_side
from rallylab.functions.sides import explode_sides, side_column
from rallylab.operators.examples import label_with_replies
from rallylab.operators.relational import with_columns_evaluated_once
from rallylab.operators.sequences import explode_bitmask
from rallylab.operators.settings import AGENT_COLUMNS, with_agent_name, with_settings

_VALID_REPLIES = (*rules.COMMANDS, rules.RESET)


class BatchPolicy(Protocol):
    """A Python policy evaluated on batches of states. It is instantiated once per task, so it may load a model."""

    inputs: ClassVar[Sequence[str]]

    def __call__(self, states: pd.DataFrame) -> Sequence[str | None]:
        """Return a command for each row of ``states``, which has the columns listed in ``inputs``."""


class BatchBaseline:
    """Example batch policy that implements the rule baseline in NumPy."""

    inputs = ("is_server", "ball_served", "ball_x", "platform_x", "pred_landing_x")
    DEAD_ZONE = 5

    def __call__(self, states: pd.DataFrame) -> np.ndarray:
        awaiting_serve = ~states["ball_served"]
        should_serve = awaiting_serve & states["is_server"]
        offset = (
            states["pred_landing_x"]
            - states["platform_x"]
            - rules.CURRENT.paddle_centre
        )
        conditions = {
            rules.SERVE_TO_LEFT: should_serve
            & (states["ball_x"] >= rules.CURRENT.midcourt_ball_x),
            rules.SERVE_TO_RIGHT: should_serve,
            rules.NONE: awaiting_serve | (offset.abs() <= self.DEAD_ZONE),
            rules.MOVE_LEFT: offset < 0,
            rules.MOVE_RIGHT: offset > 0,
        }
        return np.array(list(conditions), object)[
            np.argmax(list(conditions.values()), axis=0)
        ]


def as_pandas_udf(policy_cls: type[BatchPolicy]) -> Column:
    """Wrap a batch policy in an iterator pandas UDF. Only its ``inputs`` columns are sent to Python."""

    def predict_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        policy = policy_cls()
        for states in batches:
            yield pd.Series(policy(states), dtype=object)

    return F.pandas_udf(predict_batches, "string")(F.struct(*policy_cls.inputs))


def simple_policies(dead_zones: Sequence[int]) -> dict[str, Column]:
    """Return common bot policies by name: stand still, follow the landing point, or follow the ball."""
    target_columns = {"landing": "pred_landing_x", "ball": "ball_x"}
    follow_policies = {
        f"follow_{name}_{dead_zone}": rule_command(
            dead_zone, aim=F.col(target_column).cast("double")
        )
        for name, target_column in target_columns.items()
        for dead_zone in dead_zones
    }
    return {"stand_still": F.lit(rules.NONE), **follow_policies}


def _side_relative_columns() -> dict[str, Column]:
    is_server = F.col("side") == F.col("serving_side")
    return {
        "platform_x": side_column("platform_{}_x"),
        "pred_landing_x": predict_landing_x_for_side(),
        "is_server": is_server,
    }


def apply_policy(frames: DataFrame, policy: Column) -> DataFrame:
    """Return the policy's reply for every frame and side, in the format of the ``actions`` table.

    Round-ending frames get RESET, and invalid commands become NONE. The policy is evaluated during the scan, so only
    bitmasks of its replies are shuffled. Duplicate frames yield a single reply, even if the policy is
    non-deterministic.
    """
    predictions = (
        frames.withColumn("side", explode_sides())
        .withColumns(_side_relative_columns())
        .withColumn("answer", policy)
    )
    replies = predictions.withColumn(
        "reply", F.when(is_live(), command(F.col("answer"))).otherwise(rules.RESET)
    )
    masks = replies.groupBy("match_id", chunk_id(), "side").agg(
        seq_mask().alias("shown"),
        *[seq_mask(F.col("reply") == reply).alias(reply) for reply in _VALID_REPLIES],
    )
    action = F.coalesce(*[F.when(in_mask(reply), reply) for reply in _VALID_REPLIES])
    return explode_bitmask(masks, "shown").select(
        "match_id", "seq", "side", action.alias("action")
    )


def compute_policy_agreement(
    frames: DataFrame,
    actions: DataFrame,
    settings: DataFrame,
    policies: Mapping[str, Column],
) -> DataFrame:
    """Count, per agent and policy, the live frames where the agent's reply matches the policy's command.

    All policies are evaluated in one pass. ``closest`` flags each agent's best match, with ties broken by policy name.
    """
    labelled = with_columns_evaluated_once(
        label_with_replies(frames, actions), **_side_relative_columns()
    )
    agreement_aggs = [
        F.struct(
            F.lit(name).alias("policy"),
            F.count_if(command(policy) == F.col("action")).alias("agreed"),
        )
        for name, policy in policies.items()
    ]
    player_counts = labelled.groupBy("match_id", "side").agg(
        F.count("*").alias("examples"), F.array(*agreement_aggs).alias("counts")
    )
    rank_window = Window.partitionBy("agent").orderBy(F.desc("agreed"), "policy")
    return (
        with_agent_name(with_settings(player_counts, settings, *AGENT_COLUMNS))
        .select("agent", "examples", F.inline("counts"))
        .groupBy("agent", "policy")
        .agg(F.sum("examples").alias("examples"), F.sum("agreed").alias("agreed"))
        .withColumns(
            {
                "agreement": F.col("agreed") / F.col("examples"),
                "closest": F.row_number().over(rank_window) == 1,
            }
        )
    )
