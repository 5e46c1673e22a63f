"""Validate logged matches against the game rules."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallylab import rules
from rallylab.functions import motion
from rallylab.functions.chunks import CHUNK_KEY, chunk_id, count_set_bits, seq_mask
from rallylab.functions.court import expected_status, is_hard, vertical_speed
from rallylab.operators import flight
from rallylab.operators.relational import with_columns_evaluated_once
from rallylab.operators.releases import RELEASE, RuleBook
from rallylab.operators.replies import with_replies
from rallylab.operators.rounds import steps, with_rounds
from rallylab.operators.sequences import explode_bitmask
from rallylab.operators.settings import with_settings


def find_status_mismatches(frames: DataFrame) -> DataFrame:
    """Return the frames whose logged status differs from the status derived from the ball state."""
    return (
        frames.where(F.col("status") != expected_status())
        .select(
            "match_id",
            "seq",
            "status",
            expected_status().alias("expected_status"),
            "ball_y",
            "ball_vx",
            "ball_vy",
        )
        .distinct()
    )


class RuleCheck(NamedTuple):
    """A per-frame rule predicate, null where the rule does not apply. ``side`` distinguishes checks of the same rule."""

    rule: str
    ok: Column
    side: str | None = None


def _aggregate_findings(
    df: DataFrame, checks: Sequence[RuleCheck], *match_cols: Column
) -> DataFrame:
    """Aggregate to one row per chunk and check, with bitmasks of the ``checked`` and ``broken`` frames.

    The result is small enough to persist and reuse for both :func:`violations` and :func:`summarize_findings`.
    """
    checks_by_column = {f"ok{index}": check for index, check in enumerate(checks)}
    finding_structs = [
        F.struct(
            F.lit(check.rule).alias("rule_name"),
            F.lit(check.side).cast("string").alias("side"),
            seq_mask(F.col(name).isNotNull()).alias("checked"),
            seq_mask(~F.col(name)).alias("broken"),
            F.min(F.when(~F.col(name), F.col("seq"))).alias("first_broken"),
        )
        for name, check in checks_by_column.items()
    ]
    return (
        with_columns_evaluated_once(
            df, **{name: check.ok for name, check in checks_by_column.items()}
        )
        .groupBy(*CHUNK_KEY, *match_cols)
        .agg(F.array(*finding_structs).alias("findings"))
        .select("*", F.inline("findings"))
        .drop("findings")
    )


def check_rules(
    frames: DataFrame,
    actions: DataFrame,
    settings: DataFrame,
    rule_book: RuleBook | None = None,
) -> DataFrame:
    """Check all six gameplay rules in a single pass over the frames and return the findings.

    With a ``rule_book``, each match is validated against its ``RELEASE`` setting, reported as ``rule_version``.
    """
    game, setting_names, version_cols = rules.CURRENT, ["difficulty", "init_vel"], []
    if rule_book:
        game, setting_names, version_cols = (
            rule_book.rules(),
            [*setting_names, RELEASE],
            [rule_book.version()],
        )

    def is_valid_paddle_step(side: str) -> Column:
        return motion.paddle_step(side) == motion.expected_paddle_step(side, game)

    steps_df = steps(
        frames,
        *flight.SCENE_COLUMNS,
        "serving_side",
        F.nullif("status", F.lit(rules.ALIVE)).alias("ending"),
        depth=2,
    )
    steps_df = with_replies(
        with_rounds(steps_df, frames, settings, *setting_names),
        actions,
        to_previous=True,
    )
    checks = [
        RuleCheck(
            "status", F.coalesce("ending", F.lit(rules.ALIVE)) == expected_status(game)
        ),
        RuleCheck("serve", motion.is_valid_serve(game)),
        *[
            RuleCheck("paddle", is_valid_paddle_step(side), side)
            for side in rules.SIDES
        ],
        RuleCheck("blocker", motion.is_valid_blocker_motion(game)),
        RuleCheck("speedup", motion.is_valid_speedup(game)),
        RuleCheck("slice", F.col("ball_vx") == F.col("expected_vx")),
    ]
    return _aggregate_findings(
        flight.with_slices(flight.with_contacts(steps_df, game), game),
        checks,
        *version_cols,
    )


def check_round_starts(frames: DataFrame) -> DataFrame:
    """Check the rules that apply between the court reset and the serve, and return the findings."""
    is_unserved = ~F.col("ball_served")
    is_first_frame = F.col("frame") == 0
    paddles_centred = (F.col("platform_1p_x") == rules.PADDLE_START_X) & (
        F.col("platform_2p_x") == rules.PADDLE_START_X
    )
    checks = [
        RuleCheck("court_reset", F.when(is_first_frame, paddles_centred & is_unserved)),
        RuleCheck("ball_on_paddle", F.when(is_unserved, motion.ball_on_paddle())),
        RuleCheck(
            "ball_at_rest",
            F.when(is_unserved, (F.col("ball_vx") == 0) & (F.col("ball_vy") == 0)),
        ),
        RuleCheck(
            "served_in_time",
            F.when(is_unserved, F.col("frame") < rules.FORCED_SERVE_FRAME),
        ),
    ]
    return _aggregate_findings(
        frames.where(is_first_frame | is_unserved).select("*", chunk_id()), checks
    )


def violations(findings: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per failed check. ``side`` is set for the paddle rule, which is checked once per paddle."""
    return explode_bitmask(findings, "broken").select(
        "match_id", "seq", "rule_name", "side", *extra_cols
    )


def summarize_findings(findings: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the check count, violation count and first violation per match and rule."""
    return findings.groupBy("match_id", "rule_name", *extra_cols).agg(
        count_set_bits("checked").alias("checked"),
        count_set_bits("broken").alias("violations"),
        F.min("first_broken").alias("first_violation_seq"),
    )


def check_observed_settings(frames: DataFrame, settings: DataFrame) -> DataFrame:
    """Compare each match's observed serve speed and blocker presence with its settings.

    A check is null if the log has no serve or no blocker position to compare.
    """
    steps_df = steps(
        frames, "ball_served", "ball_vy", (F.col("blocker_y") != 0).alias("has_blocker")
    )
    observed_df = steps_df.groupBy("match_id").agg(
        F.mode(
            F.when(F.col("ball_served") & ~F.col("prev_ball_served"), vertical_speed()),
            True,
        ).alias("serve_speed"),
        F.bool_or("has_blocker").alias("blocker_seen"),
    )
    return with_settings(observed_df, settings, "difficulty", "init_vel").select(
        *("match_id", "difficulty", "init_vel", "serve_speed", "blocker_seen"),
        (F.col("serve_speed") == F.col("init_vel")).alias("speed_ok"),
        (F.col("blocker_seen") == is_hard()).alias("difficulty_ok"),
    )
