"""Bootstrap confidence intervals for the mean round length."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylab.operators.scoring import get_round_ends, score_rounds
from rallylab.operators.settings import AGENT_COLUMNS

_CELLS_PER_DRAW = 1 << 22


def _bootstrap_interval(
    lengths: np.ndarray, counts: np.ndarray, seed: int, resamples: int
) -> np.ndarray:
    """Compute the 95% interval. Sampling n rounds with replacement is one multinomial draw over the length histogram."""
    rng = np.random.default_rng(seed)
    num_rounds = counts.sum()
    batch_size = max(1, _CELLS_PER_DRAW // len(lengths))
    totals = [
        rng.multinomial(
            num_rounds, counts / num_rounds, min(batch_size, resamples - offset)
        )
        @ lengths.astype(np.int64)
        for offset in range(0, resamples, batch_size)
    ]
    return (
        np.quantile(np.concatenate(totals), [0.025, 0.975], method="inverted_cdf")
        / num_rounds
    )


def bootstrap_round_lengths(
    frames: DataFrame, settings: DataFrame, resamples: int = 2000, seed: int = 0
) -> DataFrame:
    """Compute each agent's mean round length, its standard error and a 95% bootstrap confidence interval.

    Spark aggregates each agent's rounds into a length histogram, which the rules limit to a few thousand bins.
    The cost of resampling is therefore independent of the number of rounds played.
    """

    @F.pandas_udf("array<double>")
    def interval_udf(
        lengths: pd.Series, counts: pd.Series, seeds: pd.Series
    ) -> pd.Series:
        return pd.Series(
            [
                _bootstrap_interval(*agent_args, resamples)
                for agent_args in zip(lengths, counts, seeds)
            ]
        )

    histogram_df = (
        score_rounds(get_round_ends(frames), settings, *AGENT_COLUMNS)
        .select(
            F.explode(F.array_distinct(F.array_compact(F.array(*AGENT_COLUMNS)))).alias(
                "agent"
            ),
            "round_length",
        )
        .groupBy("agent", "round_length")
        .count()
    )
    agent_stats_df = histogram_df.groupBy("agent").agg(
        F.sum("count").alias("rounds"),
        (F.sum(F.col("round_length") * F.col("count")) / F.sum("count")).alias(
            "mean_length"
        ),
        F.sort_array(F.collect_list(F.struct("round_length", "count"))).alias("bars"),
    )
    sum_of_squares = F.aggregate(
        "bars",
        F.lit(0.0),
        lambda acc, x: acc
        + x["count"] * F.pow(x["round_length"] - F.col("mean_length"), 2),
    )
    agent_seed = F.shiftrightunsigned(F.xxhash64("agent", F.lit(seed)), 1)
    return agent_stats_df.withColumn(
        "bounds", interval_udf("bars.round_length", "bars.count", agent_seed)
    ).select(
        "agent",
        "rounds",
        "mean_length",
        (F.sqrt(sum_of_squares) / F.col("rounds")).alias("standard_error"),
        F.col("bounds")[0].alias("ci_low"),
        F.col("bounds")[1].alias("ci_high"),
    )
