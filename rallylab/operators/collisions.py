"""Audit ball flight: check that expected collisions occurred and that the ball moved in a straight line between them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallylab.functions.numbers import clamp, try_cast_int, wide
from rallylab.operators.flight import (
    SCENE_COLUMNS,
    CollisionBody,
    get_collision_bodies,
    free_flight_position,
    swept_box_overlaps,
    direction_reversed,
    with_wall_contacts,
)
from rallylab.operators.relational import with_columns_evaluated_once
from rallylab.operators.releases import CURRENT_RULE_BOOK, RuleBook
from rallylab.operators.rounds import steps, with_rounds
from rallylab.rules import Rules

NOT_JUDGED = "NOT_JUDGED"
_VERDICTS_BY_SEVERITY = ("NO_BOUNCE", "MISPLACED", NOT_JUDGED, "OK")


def _obstacle_bounds(body: CollisionBody) -> Column:
    bounds = [
        bound.alias(f"{prefix}_{axis}")
        for axis in "xy"
        for prefix, bound in zip(("low", "high"), body.reach(axis))
    ]
    return F.when(
        swept_box_overlaps(body), F.struct(F.lit(body.name).alias("body"), *bounds)
    )


def _overlap_times(axis: str) -> dict[str, Column]:
    """Return the entry and exit times of the ball's overlap with the body along one axis, as fractions of the step."""
    start = wide(f"prev_ball_{axis}")
    velocity = F.col(f"in_v{axis}")
    low = F.col(f"low_{axis}")
    high = F.col(f"high_{axis}")
    times = F.try_divide(low - start, velocity), F.try_divide(high - start, velocity)
    inf_if_overlapping = F.when(start.between(low, high), float("inf"))
    return {
        f"enters_{axis}": F.coalesce(
            F.least(*times), -inf_if_overlapping, F.lit(float("inf"))
        ),
        f"leaves_{axis}": F.coalesce(F.greatest(*times), F.lit(float("inf"))),
    }


def _must_hit_body() -> Column:
    """Check that the ball starts outside the body and either hits it from above or below or would end inside it."""
    entry_time = F.greatest("enters_x", "enters_y")
    exit_time = F.least("leaves_x", "leaves_y")
    intersects = (
        F.col("body").isNotNull()
        & (entry_time > 0)
        & (entry_time <= 1)
        & (entry_time < exit_time)
    )
    return intersects & ((F.col("enters_y") > 0) | (exit_time > 1))


def _bounce_axis() -> Column:
    """Return the axis along which the ball must reverse. At a corner it may bounce off either face."""
    bounced_off_side = (
        (F.col("enters_x") > 0) & direction_reversed("x") & ~direction_reversed("y")
    )
    return F.when(
        F.col("hits_body") & (F.col("enters_y") >= 0) & ~bounced_off_side, "y"
    ).otherwise("x")


def _expected_position(axis: str, game: Rules) -> Column:
    face = F.when(F.col(f"in_v{axis}") > 0, F.col(f"low_{axis}")).otherwise(
        F.col(f"high_{axis}")
    )
    position = F.when(F.col("hits_body") & (F.col("axis") == axis), face).otherwise(
        free_flight_position(axis)
    )
    return try_cast_int(
        clamp(position, 0, game.ball_max_x) if axis == "x" else position
    )


def _bounce_verdict(bounced: Column, position_ok: Column) -> Column:
    return F.when(~bounced, "NO_BOUNCE").when(position_ok, "OK").otherwise("MISPLACED")


def _wall_verdict(game: Rules) -> Column:
    """Validate a wall bounce. A wall always reverses the ball; only a body's side face can then move it off the wall."""
    x = F.col("ball_x")
    position_ok = (
        (x == clamp(free_flight_position("x"), 0, game.ball_max_x))
        | (x == F.col("low_x"))
        | (x == F.col("high_x"))
    )
    return F.when(
        F.col("at_wall"),
        F.when(F.col("in_vx") == 0, NOT_JUDGED).otherwise(
            _bounce_verdict(direction_reversed("x"), position_ok)
        ),
    )


def _body_verdict() -> Column:
    position_ok = F.col("ball_x").eqNullSafe(F.col("expected_x")) & F.col(
        "ball_y"
    ).eqNullSafe(F.col("expected_y"))
    bounced = F.when(F.col("axis") == "y", direction_reversed("y")).otherwise(
        direction_reversed("x")
    )
    return F.when(F.col("hits_body"), _bounce_verdict(bounced, position_ok)).when(
        F.col("body").isNotNull(), NOT_JUDGED
    )


def _flight_steps(
    frames: DataFrame, settings: DataFrame, rule_book: RuleBook
) -> DataFrame:
    """Return the in-flight steps with the ``wall`` and ``body`` in the ball's path. ``free`` marks steps with neither."""
    in_flight_df = steps(frames, *SCENE_COLUMNS).where("prev_ball_served")
    wall_contacts_df = with_wall_contacts(
        with_rounds(in_flight_df, frames, *rule_book.dated(settings, "difficulty")),
        rule_book.rules(),
    )
    obstacles_df = wall_contacts_df.select(
        "*",
        F.inline(
            F.array(
                F.coalesce(
                    *map(_obstacle_bounds, get_collision_bodies(rule_book.rules()))
                )
            )
        ),
    )
    return obstacles_df.withColumn("free", ~F.col("at_wall") & F.col("body").isNull())


def audit_collisions(
    frames: DataFrame, settings: DataFrame, rule_book: RuleBook = CURRENT_RULE_BOOK
) -> DataFrame:
    """Return one row per frame in which the ball's path touched a wall, a paddle or the blocker.

    ``surface`` is the body if there is one, otherwise the wall, and ``axis`` is the axis along which the ball must
    reverse. The ball must end the step against that face, with its motion along the other axis unaffected. Wall and
    body are validated separately, and ``verdict`` is the more severe result: NO_BOUNCE if the ball did not reverse,
    MISPLACED if it reversed but ended in the wrong position, or OK. It is NOT_JUDGED if the outcome is ambiguous
    because the ball was already touching the body or only grazes it.
    """
    candidates_df = _flight_steps(frames, settings, rule_book).where(~F.col("free"))
    game = rule_book.rules()
    overlaps_df = with_columns_evaluated_once(
        candidates_df, **_overlap_times("x"), **_overlap_times("y")
    )
    collisions_df = with_columns_evaluated_once(
        overlaps_df, hits_body=_must_hit_body()
    ).withColumn("axis", _bounce_axis())
    expected_df = with_columns_evaluated_once(
        collisions_df,
        **{f"expected_{axis}": _expected_position(axis, game) for axis in "xy"},
    )
    ranked_verdicts = [
        F.when(F.lit(name).isin(F.col("wall_verdict"), F.col("body_verdict")), name)
        for name in _VERDICTS_BY_SEVERITY
    ]
    return with_columns_evaluated_once(
        expected_df, wall_verdict=_wall_verdict(game), body_verdict=_body_verdict()
    ).select(
        *("match_id", "seq", "round_no"),
        F.coalesce("body", F.concat("wall", F.lit("_WALL"))).alias("surface"),
        F.when(F.col("hits_body") | F.col("at_wall"), F.col("axis")).alias("axis"),
        *("expected_x", "expected_y", "ball_x", "ball_y"),
        F.coalesce(*ranked_verdicts).alias("verdict"),
        *("wall", "wall_verdict", "body_verdict"),
    )


def audit_free_flight(
    frames: DataFrame, settings: DataFrame, rule_book: RuleBook = CURRENT_RULE_BOOK
) -> DataFrame:
    """Return the frames in which an unobstructed ball did not move by its velocity or changed velocity."""
    position_checks = [
        F.col(f"ball_{axis}") == free_flight_position(axis) for axis in "xy"
    ]
    velocity_checks = [F.col(f"ball_v{axis}") == F.col(f"in_v{axis}") for axis in "xy"]
    return (
        _flight_steps(frames, settings, rule_book)
        .where("free")
        .select(
            *("match_id", "seq", "round_no", "ball_x", "ball_y"),
            *[free_flight_position(axis).alias(f"expected_{axis}") for axis in "xy"],
            *("ball_vx", "ball_vy"),
            *[try_cast_int(F.col(name)).alias(name) for name in ("in_vx", "in_vy")],
            (position_checks[0] & position_checks[1]).alias("position_ok"),
            (velocity_checks[0] & velocity_checks[1]).alias("velocity_ok"),
        )
        .where(~(F.col("position_ok") & F.col("velocity_ok")))
    )
