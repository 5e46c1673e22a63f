"""Detect ball collisions with walls, paddles and the blocker between consecutive logged frames.

A frame logs the velocity *after* any bounce. The incoming velocity is the previous frame's velocity, with the
speed incremented by one if a speed-up was due in between.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallylab import rules
from rallylab.functions.court import is_hard
from rallylab.functions.motion import paddle_step, speedup_number
from rallylab.functions.numbers import try_cast_int, have_opposite_signs, wide
from rallylab.functions.sides import select_by_side
from rallylab.operators.motion import BALL_COLUMNS, PADDLE_COLUMNS
from rallylab.operators.relational import with_columns_evaluated_once
from rallylab.operators.releases import CURRENT_RULE_BOOK, RuleBook
from rallylab.operators.rounds import steps, with_rounds
from rallylab.rules import CURRENT, Rules

SCENE_COLUMNS = (
    *BALL_COLUMNS,
    *PADDLE_COLUMNS,
    "platform_1p_y",
    "platform_2p_y",
    "blocker_x",
    "blocker_y",
)
BLOCKER = "BLOCKER"


class CollisionBody(NamedTuple):
    """A rectangle that the ball can hit, positioned by the columns ``<prefix>_x`` and ``<prefix>_y``."""

    name: str
    prefix: str
    width: int
    height: int
    ball_size: int

    def present(self) -> Column:
        return is_hard() if self.name == BLOCKER else F.lit(True)

    def reach(self, axis: str) -> tuple[Column, Column]:
        """Return the minimum and maximum coordinates of the ball's corner at which the ball touches this body."""
        start = wide(f"{self.prefix}_{axis}")
        return start - self.ball_size, start + (
            self.width if axis == "x" else self.height
        )


def get_collision_bodies(game_rules: Rules = CURRENT) -> list[CollisionBody]:
    """Return the collision bodies in order of precedence, in case the ball touches several at once."""
    return [
        CollisionBody(
            "1P",
            "platform_1p",
            game_rules.paddle_width,
            game_rules.paddle_height,
            game_rules.ball_size,
        ),
        CollisionBody(
            "2P",
            "platform_2p",
            game_rules.paddle_width,
            game_rules.paddle_height,
            game_rules.ball_size,
        ),
        CollisionBody(
            BLOCKER,
            "blocker",
            game_rules.blocker_width,
            game_rules.blocker_height,
            game_rules.ball_size,
        ),
    ]


def velocity_changed() -> Column:
    """Return a cheap pre-filter that keeps every bounce and drops about 90% of frames."""
    return (F.col("ball_vx") != F.col("prev_ball_vx")) | (
        F.col("ball_vy") != F.col("prev_ball_vy")
    )


def free_flight_position(axis: str) -> Column:
    """Return the ball's projected position along ``axis``, assuming no collision."""
    return F.col(f"prev_ball_{axis}") + F.col(f"in_v{axis}")


def direction_reversed(axis: str) -> Column:
    return have_opposite_signs(F.col(f"in_v{axis}"), F.col(f"ball_v{axis}"))


def with_wall_contacts(steps_df: DataFrame, game_rules: Rules = CURRENT) -> DataFrame:
    """Add ``in_vx``, ``in_vy``, ``wall``, ``at_wall`` and ``wall_bounce`` to steps that have round columns.

    The velocities are null unless the ball was already in flight in the previous frame.
    """

    def incoming_velocity(column_name: str) -> Column:
        increment = (
            F.when(speedup_number(game_rules).isNull(), 0)
            .when(F.col(column_name) > 0, 1)
            .otherwise(-1)
        )
        return F.when(F.col("prev_ball_served"), wide(column_name) + increment)

    projected_x = free_flight_position("x")
    return (
        with_columns_evaluated_once(
            steps_df,
            in_vx=incoming_velocity("prev_ball_vx"),
            in_vy=incoming_velocity("prev_ball_vy"),
        )
        .withColumn(
            "wall",
            F.when(projected_x <= 0, "LEFT").when(
                projected_x >= game_rules.ball_max_x, "RIGHT"
            ),
        )
        .withColumns(
            {
                "at_wall": F.col("wall").isNotNull(),
                "wall_bounce": F.col("wall").isNotNull() & direction_reversed("x"),
            }
        )
    )


def swept_box_overlaps(body: CollisionBody) -> Column:
    """Check whether the ball's swept bounding box overlaps the body."""
    overlaps = body.present()
    for axis in "xy":
        low, high = body.reach(axis)
        endpoints = F.col(f"prev_ball_{axis}"), free_flight_position(axis)
        overlaps &= (F.least(*endpoints) <= high) & (F.greatest(*endpoints) >= low)
    return overlaps


def with_contacts(steps_df: DataFrame, game_rules: Rules = CURRENT) -> DataFrame:
    """Add the columns of :func:`with_wall_contacts`, then ``hit_object`` and ``is_return``.

    A hit requires both an overlap and a change of direction. Otherwise the frame in which the ball leaves a paddle
    would count as a second hit.
    """
    is_deflected = direction_reversed("y") | (
        direction_reversed("x") & ~F.col("at_wall")
    )
    touched_body = F.coalesce(
        *[
            F.when(swept_box_overlaps(body), body.name)
            for body in get_collision_bodies(game_rules)
        ]
    )
    returning_side = F.when(F.col("ball_vy") < 0, "1P").when(F.col("ball_vy") > 0, "2P")
    hits_df = with_columns_evaluated_once(
        with_wall_contacts(steps_df, game_rules),
        hit_object=F.when(is_deflected, touched_body),
    )
    return hits_df.withColumn(
        "is_return", F.coalesce(F.col("hit_object") == returning_side, F.lit(False))
    )


def with_slices(contacts: DataFrame, game_rules: Rules = CURRENT) -> DataFrame:
    """Add ``paddle_step``, ``slice_kind`` and ``expected_vx``. Only returns in non-easy matches have a ``slice_kind``.

    The outgoing speed is derived from the vertical speed on each return, so boosts do not accumulate.
    """
    in_vx = F.col("in_vx")
    slice_kind = F.col("slice_kind")
    alignment = F.signum("paddle_step") * F.signum(in_vx)
    classification = (
        F.when(F.col("at_wall"), "WALL")
        .when(alignment > 0, "BOOST")
        .when(alignment < 0, "REVERSE")
        .otherwise("FLAT")
    )
    direction = F.when(in_vx > 0, 1).otherwise(-1)
    speed = F.abs("in_vy")
    expected_vx = (
        F.when(slice_kind == "WALL", -in_vx)
        .when(slice_kind == "BOOST", direction * (speed + game_rules.slice_boost))
        .when(slice_kind == "REVERSE", -direction * speed)
        .when(slice_kind == "FLAT", direction * speed)
    )
    paddle_steps_df = contacts.withColumn(
        "paddle_step",
        select_by_side({side: paddle_step(side) for side in rules.SIDES}, "hit_object"),
    )
    is_slice = F.col("is_return") & (F.col("difficulty") != rules.EASY)
    return with_columns_evaluated_once(
        paddle_steps_df, slice_kind=F.when(is_slice, classification)
    ).withColumn("expected_vx", expected_vx)


def _cast_to_ints(*column_names: str) -> list[Column]:
    return [try_cast_int(F.col(name)).alias(name) for name in column_names]


def find_wall_bounces(frames: DataFrame) -> DataFrame:
    """Return one row per frame in which the ball bounced off a side wall."""
    contacts_df = with_wall_contacts(
        with_rounds(steps(frames, *BALL_COLUMNS).where(velocity_changed()), frames)
    )
    return contacts_df.where("wall_bounce").select(
        "match_id",
        "seq",
        "round_no",
        "wall",
        "ball_y",
        *_cast_to_ints("in_vx", "in_vy"),
        F.col("ball_vx").alias("out_vx"),
    )


def _find_velocity_changes(
    frames: DataFrame, settings: DataFrame, rule_book: RuleBook
) -> DataFrame:
    changes_df = steps(frames, *SCENE_COLUMNS).where(velocity_changed())
    return with_contacts(
        with_rounds(changes_df, frames, *rule_book.dated(settings, "difficulty")),
        rule_book.rules(),
    )


def find_contacts(
    frames: DataFrame, settings: DataFrame, rule_book: RuleBook = CURRENT_RULE_BOOK
) -> DataFrame:
    """Return one row per frame in which a paddle or the blocker deflected the ball."""
    return (
        _find_velocity_changes(frames, settings, rule_book)
        .where(F.col("hit_object").isNotNull())
        .select(
            "match_id",
            "seq",
            "round_no",
            "hit_object",
            *_cast_to_ints("in_vx", "in_vy"),
            F.col("ball_vx").alias("out_vx"),
            F.col("ball_vy").alias("out_vy"),
            "at_wall",
            "is_return",
        )
    )


def audit_slices(
    frames: DataFrame, settings: DataFrame, rule_book: RuleBook = CURRENT_RULE_BOOK
) -> DataFrame:
    """Classify each return in matches with slicing, and validate its outgoing horizontal velocity."""
    return (
        with_slices(
            _find_velocity_changes(frames, settings, rule_book), rule_book.rules()
        )
        .where(F.col("slice_kind").isNotNull())
        .select(
            "match_id",
            "seq",
            F.col("hit_object").alias("side"),
            *_cast_to_ints("in_vx", "in_vy", "paddle_step"),
            "slice_kind",
            *_cast_to_ints("expected_vx"),
            F.col("ball_vx").alias("out_vx"),
            (F.col("ball_vx") == F.col("expected_vx")).alias("ok"),
        )
    )
