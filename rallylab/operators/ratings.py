"""Bradley-Terry and Elo ratings, which account for opponent strength. Both use iterative joins over agent pairs."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallylab.functions.clock import utc_date
from rallylab.operators.graphs import Graph
from rallylab.workspace import IterationCheckpointer, materialize, scratch_folder

ELO_START = 1500.0
ELO_FACTOR = 32.0
ELO_SCALE = 400.0
_ANDERSON_HISTORY_SIZE = 16
_ROUNDING_TOLERANCE = 1e-10
_DAYS_PER_SNAPSHOT = 16
_DAILY_ELO_SCHEMA = (
    "node string, play_date date, played bigint, rating_before double, value double"
)


def _aggregate_pair_totals(agent_matches: DataFrame, *group_by: Column) -> DataFrame:
    """Aggregate ``games`` and ``points`` per ordered pair of agents. A draw is worth half a point."""
    points = (F.signum(F.col("score") - F.col("opponent_score")) + 1) / 2
    grouped = agent_matches.groupBy(
        F.col("agent").alias("src"), F.col("opponent").alias("dst"), *group_by
    )
    return grouped.agg(F.count("*").alias("games"), F.sum(points).alias("points"))


def _logistic(value: Column) -> Column:
    return 1 / (1 + F.exp(-value))


class _AndersonAccelerator:
    """Anderson acceleration: finds the weighted combination of recent iterates that minimizes the residual."""

    def __init__(self):
        self._products = np.zeros((0, 0))

    def weights(self, inner_products: list[float]) -> np.ndarray:
        """Update the residual history and return the mixing weights.

        ``inner_products`` are those of the latest residual with itself and the earlier residuals, newest first.
        """
        size = len(inner_products)
        gram_matrix = np.zeros((size, size))
        gram_matrix[1:, 1:] = self._products[: size - 1, : size - 1]
        gram_matrix[0, :] = gram_matrix[:, 0] = inner_products
        self._products = gram_matrix
        norms = np.sqrt(np.diag(gram_matrix))
        weights = (
            np.linalg.solve(
                gram_matrix / np.outer(norms, norms) + 1e-10 * np.eye(size), 1 / norms
            )
            / norms
        )
        return weights / weights.sum()


def _make_strength_step(graph: Graph) -> Callable[[DataFrame], DataFrame]:
    """Build the update step, which compares each agent's points with those predicted by its log-strength ``value``.

    The step prepends an improved estimate to the agent's ``proposals``. ``error`` is the shift that would cancel the
    gap between actual and expected points through the agent's virtual games alone. Shifting all agents equally leaves
    the odds of real games unchanged, so the maximum ``error`` bounds every agent's true error.
    """
    log_odds = F.col("src_value") - F.col("dst_value")
    expected_points_aggs = [
        F.sum(F.col("games") * _logistic(log_odds)).alias("due"),
        F.sum(F.col("games") * _logistic(-log_odds)).alias("due_against"),
    ]
    virtual_wins = 2 * _logistic(F.col("value"))
    virtual_losses = 2 * _logistic(-F.col("value"))
    wins = F.col("points") + 1
    losses = F.col("played") - F.col("points") + 1
    shift = F.log(wins / (F.col("due") + virtual_wins)) - F.log(
        losses / (F.col("due_against") + virtual_losses)
    )
    slope = F.greatest(
        virtual_wins * virtual_losses / 2, F.col("played") * _ROUNDING_TOLERANCE
    )
    history_entries = {
        "proposals": F.col("value") + shift,
        "residuals": shift * F.sqrt(wins * losses / (wins + losses)),
    }
    columns = [
        *map(F.col, ("node", "played", "points", "value")),
        *[
            F.slice(F.array_prepend(name, value), 1, _ANDERSON_HISTORY_SIZE).alias(name)
            for name, value in history_entries.items()
        ],
        (F.abs(wins - F.col("due") - virtual_wins) / slope).alias("error"),
    ]

    def update_step(agents_df: DataFrame) -> DataFrame:
        expected_df = (
            graph.attach(agents_df, "src", "dst")
            .groupBy(F.col("src").alias("node"))
            .agg(*expected_points_aggs)
        )
        return agents_df.join(expected_df, "node").select(*columns)

    return update_step


def _iterate_until_converged(
    graph: Graph, agents_df: DataFrame, tolerance: float, max_steps: int
) -> DataFrame:
    update_step = _make_strength_step(graph)
    accelerator = _AndersonAccelerator()
    checkpointer = IterationCheckpointer()
    inner_product_aggs = [
        F.sum(F.get("residuals", 0) * F.get("residuals", i))
        for i in range(_ANDERSON_HISTORY_SIZE)
    ]
    weighted_sum = F.aggregate(
        F.zip_with("proposals", "weights", lambda x, w: x * w),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    for _ in range(max_steps):
        agents_df = checkpointer.advance(update_step(agents_df))
        max_error, *inner_products = agents_df.agg(
            F.max("error"), *inner_product_aggs
        ).first()
        if max_error <= tolerance:
            return agents_df
        weights = accelerator.weights(
            [product for product in inner_products if product is not None]
        )
        agents_df = agents_df.withColumn("weights", F.lit(weights)).withColumn(
            "value", weighted_sum
        )
    raise RuntimeError(f"Strengths did not converge in {max_steps} steps.")


def fit_bradley_terry(
    agent_matches: DataFrame, tolerance: float = 0.008, max_steps: int = 2000
) -> DataFrame:
    """Fit Bradley-Terry strengths, each within the relative ``tolerance`` of the exact solution.

    Every agent also gets a virtual win and a virtual loss against an opponent of strength 1, which keeps the
    strengths of unbeaten agents finite and puts disconnected components on the same scale. Only a few aggregates
    per step are collected to the driver.
    """
    graph = Graph(_aggregate_pair_totals(agent_matches))
    empty_history = F.array().cast("array<double>")
    agents_df = materialize(
        graph.edges.groupBy(F.col("src").alias("node"))
        .agg(F.sum("games").alias("played"), F.sum("points").alias("points"))
        .withColumns(
            {
                "value": F.lit(0.0),
                "proposals": empty_history,
                "residuals": empty_history,
            }
        )
    )
    if not graph.is_empty:
        agents_df = _iterate_until_converged(graph, agents_df, tolerance, max_steps)
    return agents_df.select(
        F.col("node").alias("agent"),
        "played",
        "points",
        F.exp("value").alias("strength"),
    )


def compute_daily_elo(agent_matches: DataFrame) -> DataFrame:
    """Compute Elo ratings before and after each day on which an agent played, with one update per day.

    Days must be processed in order, so each is one distributed step that reads only that day's pairs and writes
    only that day's players. Prior ratings come from the daily outputs since the last full snapshot, falling back
    to the snapshot itself.
    """
    graph = Graph(
        _aggregate_pair_totals(agent_matches, utc_date("ended_at").alias("play_date")),
        partition_by=["play_date"],
    )
    dates = sorted(
        row.play_date for row in graph.edges.select("play_date").distinct().collect()
    )

    expected_score = 1 / (
        1 + F.pow(10.0, (F.col("dst_value") - F.col("src_value")) / ELO_SCALE)
    )
    pair_columns = [
        F.col("src").alias("node"),
        "play_date",
        "games",
        (F.col("points") - F.col("games") * expected_score).alias("surplus"),
    ]
    rating_before = F.max("src_value")
    daily_aggs = [
        F.sum("games").alias("played"),
        rating_before.alias("rating_before"),
        (rating_before + ELO_FACTOR * F.sum("surplus") / F.sum("games")).alias("value"),
    ]

    def read_ratings(paths: list[str]) -> DataFrame:
        return agent_matches.sparkSession.read.schema(_DAILY_ELO_SCHEMA).parquet(*paths)

    def get_latest_ratings(df: DataFrame) -> DataFrame:
        latest_rating = F.coalesce(F.max_by("value", "play_date"), F.lit(ELO_START))
        return df.groupBy("node").agg(
            F.max("play_date").alias("play_date"), latest_rating.alias("value")
        )

    scratch_dir = scratch_folder(agent_matches.sparkSession)
    checkpointer = IterationCheckpointer()
    snapshot_df, recent_paths = read_ratings([]), []
    for date in dates:
        prior_df = snapshot_df.unionByName(
            read_ratings(recent_paths), allowMissingColumns=True
        )
        if len(recent_paths) == _DAYS_PER_SNAPSHOT:
            prior_df = snapshot_df = checkpointer.advance(get_latest_ratings(prior_df))
            recent_paths = []
        pairs_df = graph.edges.where(F.col("play_date") == date)
        players_df = pairs_df.select(F.col("src").alias("node")).distinct()
        ratings_df = get_latest_ratings(
            prior_df.join(players_df, "node", "semi").unionByName(
                players_df, allowMissingColumns=True
            )
        )
        surpluses_df = graph.attach(ratings_df, "src", "dst", edges=pairs_df).select(
            *pair_columns, "src_value"
        )
        recent_paths.append(f"{scratch_dir}/{date}")
        surpluses_df.groupBy("node", "play_date").agg(*daily_aggs).write.parquet(
            recent_paths[-1]
        )
    history_df = read_ratings([f"{scratch_dir}/{date}" for date in dates])
    return history_df.withColumnsRenamed({"node": "agent", "value": "rating_after"})
