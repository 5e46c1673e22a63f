"""Estimate the effect of each release on gameplay.

Raw miss rates are confounded, because the agents and the speeds they choose also change between releases. Comparisons
are therefore stratified by agent and ball speed, then pooled with the Mantel-Haenszel method.
"""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rallylab.operators.releases import RELEASE, RuleBook
from rallylab.operators.settings import AGENT_COLUMNS, with_agent_name
from rallylab.operators.shots import shot_result_in, extract_shots

_STRATUM_COLUMNS = ("difficulty", "agent", "speed")


def _pooled_odds_ratio(confidence: float) -> list[Column]:
    """Return aggregates for the pooled odds ratio of a miss and its Robins-Breslow-Greenland confidence interval."""
    a, b, c, d = (
        F.col(name).cast("double")
        for name in ("missed", "returned", "before.missed", "before.returned")
    )
    total = a + b + c + d
    r = a * d / total
    s = b * c / total
    p = (a + d) / total
    sum_r, sum_s = F.sum(r), F.sum(s)
    variance = (
        F.try_divide(F.sum(p * r), 2 * sum_r * sum_r)
        + F.try_divide(F.sum(p * s + (1 - p) * r), 2 * sum_r * sum_s)
        + F.try_divide(F.sum((1 - p) * s), 2 * sum_s * sum_s)
    )
    odds_ratio = F.try_divide(sum_r, sum_s)
    error_factor = F.exp(NormalDist().inv_cdf((1 + confidence) / 2) * F.sqrt(variance))
    return [
        odds_ratio.alias("odds_ratio"),
        (odds_ratio / error_factor).alias("odds_low"),
        (odds_ratio * error_factor).alias("odds_high"),
    ]


def compare_releases(
    strata: DataFrame, rule_book: RuleBook, confidence: float = 0.95
) -> DataFrame:
    """Compare each release with the previous one, given ``missed`` and ``returned`` counts per release and stratum.

    ``compared`` counts the balls in strata present in both releases. ``verdict`` is HARDER or EASIER if the confidence
    interval excludes 1, UNCLEAR if it includes 1, and null if there is no interval, as for the first release.
    """
    stratum_window = Window.partitionBy(*_STRATUM_COLUMNS).orderBy(RELEASE)
    is_consecutive = F.lag(RELEASE).over(stratum_window) == F.col(RELEASE) - 1
    balls_faced = F.col("missed") + F.col("returned")
    ci_low = F.col("odds_low")
    ci_high = F.col("odds_high")
    return (
        strata.withColumn(
            "before",
            F.when(
                is_consecutive,
                F.lag(F.struct("missed", "returned")).over(stratum_window),
            ),
        )
        .groupBy("difficulty", rule_book.version())
        .agg(
            F.sum(balls_faced).alias("faced"),
            (F.sum("missed") / F.sum(balls_faced)).alias("miss_rate"),
            F.sum(F.when(F.isnull("before"), 0).otherwise(balls_faced)).alias(
                "compared"
            ),
            *_pooled_odds_ratio(confidence),
        )
        .withColumn(
            "verdict",
            F.when(ci_low > 1, "HARDER")
            .when(ci_high < 1, "EASIER")
            .when(ci_low.isNotNull(), "UNCLEAR"),
        )
    )


def compare_miss_odds(
    frames: DataFrame, settings: DataFrame, rule_book: RuleBook
) -> DataFrame:
    """Run :func:`compare_releases` on shots that named agents returned or missed, extracted under each match's rules."""
    shots_df = extract_shots(
        frames, settings, "difficulty", *AGENT_COLUMNS, RELEASE, book=rule_book
    ).where(shot_result_in("RETURNED", "WON"))
    counts = F.count_if(shot_result_in("WON")).alias("missed"), F.count_if(
        shot_result_in("RETURNED")
    ).alias("returned")
    return compare_releases(
        with_agent_name(shots_df, "receiver")
        .groupBy(*_STRATUM_COLUMNS, RELEASE)
        .agg(*counts),
        rule_book,
    )
