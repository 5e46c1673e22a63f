"""Infer from a match's frames which release it was played on.

The match date is unreliable for this: players upgrade at different times, and matches without settings have no date.
The rule values can be measured from gameplay instead. An unserved ball is centred on the server's paddle, which
reveals the sizes of both, and paddle positions and paddle and blocker speeds can be observed directly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallylab import rules
from rallylab.functions import motion
from rallylab.functions.numbers import wide
from rallylab.functions.sides import side_column
from rallylab.operators.motion import PADDLE_COLUMNS
from rallylab.operators.releases import RELEASE, RuleBook
from rallylab.operators.rounds import steps
from rallylab.operators.settings import with_settings

_OBSERVED_COLUMNS = (
    "ball_served",
    "serving_side",
    "ball_x",
    "ball_y",
    *PADDLE_COLUMNS,
    "platform_1p_y",
    "platform_2p_y",
    "blocker_x",
)


def _observed_rule_values() -> dict[str, Column]:
    """Derive :class:`~rallylab.rules.Rules` values from a frame and its predecessor, or null where not observable."""

    def is_awaiting_serve(*sides: str) -> Column:
        return ~F.col("ball_served") & F.col("serving_side").isin(*sides)

    def nonzero_speed(step: Column) -> Column:
        return F.when(step != 0, F.abs(step))

    return {
        "centred_ball_offset": F.when(
            is_awaiting_serve(*rules.SIDES),
            wide("ball_x") - side_column("platform_{}_x", "serving_side"),
        ),
        "paddle_height": F.when(
            is_awaiting_serve("2P"), wide("ball_y") - F.col("platform_2p_y")
        ),
        "ball_size": F.when(
            is_awaiting_serve("1P"), wide("platform_1p_y") - F.col("ball_y")
        ),
        "paddle_y_1p": wide("platform_1p_y"),
        "paddle_y_2p": wide("platform_2p_y"),
        "paddle_speed": F.coalesce(
            *[nonzero_speed(motion.paddle_step(side)) for side in rules.SIDES]
        ),
        "blocker_speed": F.when(
            F.col("frame") >= 3, nonzero_speed(motion.frame_delta("blocker_x"))
        ),
    }


def measure_rules(frames: DataFrame) -> DataFrame:
    """Return the rule values observed in each match's frames, with null for any that were never observed.

    Uses the most frequent value, with ties going to the lowest, so a few outlier frames do not affect the result.
    """
    rule_values = _observed_rule_values()
    observed_df = (
        steps(frames, *_OBSERVED_COLUMNS)
        .groupBy(
            "match_id", *[value.alias(name) for name, value in rule_values.items()]
        )
        .count()
    )
    unpivoted_df = observed_df.unpivot(
        ["match_id", "count"], list(rule_values), "rule", "value"
    )
    value_counts_df = unpivoted_df.groupBy("match_id", "rule", "value").agg(
        F.sum("count").alias("frames")
    )

    def most_frequent_value(rule_name: str) -> Column:
        is_candidate = (F.col("rule") == rule_name) & F.isnotnull("value")
        return F.min_by(
            "value", F.when(is_candidate, F.struct(-F.col("frames"), "value"))
        ).alias(rule_name)

    return value_counts_df.groupBy("match_id").agg(
        *map(most_frequent_value, rule_values)
    )


def _with_best_fit_release(
    frames: DataFrame, settings: DataFrame, rule_book: RuleBook
) -> DataFrame:
    """Return each match's measured rules, its date-based ``RELEASE``, and its best-fit release as a ``fit`` struct."""
    dated_release = F.coalesce(RELEASE, F.lit(len(rule_book.releases) - 1))
    candidates = []
    for release_index, release in enumerate(rule_book.releases):
        mismatches = [
            F.when(F.col(name) != getattr(release.rules, name), name)
            for name in _observed_rule_values()
        ]
        fit_fields = {
            "misses": sum(mismatch.isNotNull().cast("int") for mismatch in mismatches),
            "distance": F.abs(dated_release - release_index),
            "number": F.lit(release_index),
            "played_version": F.lit(release.rule_version),
            "unexplained": F.concat_ws(",", *mismatches),
        }
        candidates.append(
            F.struct(*[value.alias(name) for name, value in fit_fields.items()])
        )
    return with_settings(
        measure_rules(frames), rule_book.date(settings), RELEASE
    ).withColumn("fit", F.array_min(F.array(*candidates)))


def identify_releases(
    frames: DataFrame, settings: DataFrame, rule_book: RuleBook
) -> DataFrame:
    """Return the rows of :func:`measure_rules` with the versions implied by the match date and by gameplay.

    ``played_version`` is the release with the fewest mismatches against the measured values. Ties go to the release
    nearest to ``dated_version``, then to the earlier one, so a match is never flagged as ``misdated`` without evidence.
    ``unexplained`` lists the values that do not match even that release; if many matches share one, the rule book is
    missing a release.
    """
    return _with_best_fit_release(frames, settings, rule_book).select(
        "match_id",
        *_observed_rule_values(),
        rule_book.version().alias("dated_version"),
        "fit.played_version",
        (F.col("fit.played_version") != rule_book.version()).alias("misdated"),
        "fit.unexplained",
    )


def with_inferred_release(
    frames: DataFrame, settings: DataFrame, rule_book: RuleBook
) -> DataFrame:
    """Return every logged match's settings and ``RELEASE``, like :meth:`RuleBook.date` but inferred from gameplay."""
    releases_df = _with_best_fit_release(frames, settings, rule_book).select(
        "match_id", F.col("fit.number").alias(RELEASE)
    )
    return releases_df.join(settings, "match_id", "left")
