"""Validation rules for serves, paddles, the blocker and speed-ups, comparing each frame with the previous one.

The expressions expect the output of :func:`rallylab.operators.rounds.steps`, which includes the previous frame's values.
A check is null on rows to which it does not apply.
"""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from rallylab import rules
from rallylab.functions.court import is_hard, vertical_speed
from rallylab.functions.numbers import have_opposite_signs, wide
from rallylab.functions.sides import select_by_side, side_column
from rallylab.rules import CURRENT, Rules


def frame_delta(col_name: str) -> Column:
    """Return the change in a column since the previous frame."""
    return wide(col_name) - F.col(f"prev_{col_name}")


def is_serve() -> Column:
    return (
        F.col("ball_served")
        & ~F.col("prev_ball_served")
        & F.col("serving_side").isin(*rules.SIDES)
    )


def serve_direction() -> Column:
    return F.when(F.col("ball_vx") < 0, "LEFT").otherwise("RIGHT")


def is_forced_serve() -> Column:
    """Return whether the game forced the serve after a timeout. Requires the replies to the previous frame."""
    serve_requested = (
        side_column("reply_{}", "serving_side").isin(*rules.SERVES).eqNullSafe(True)
    )
    return (F.col("frame") >= rules.FORCED_SERVE_FRAME) & ~serve_requested


def ball_on_paddle(game: Rules = CURRENT) -> Column:
    """Return whether the ball rests on the centre of the serving side's paddle."""
    is_centred = (
        wide("ball_x") - side_column("platform_{}_x", "serving_side")
        == game.centred_ball_offset
    )
    return is_centred & (
        F.col("ball_y") == select_by_side(game.ball_rest_y, "serving_side")
    )


def serve_checks(game: Rules = CURRENT) -> dict[str, Column]:
    """Return checks that sides alternate serves and that the ball leaves the paddle's centre at the serve speed."""
    expected_vy = select_by_side({"1P": -1, "2P": 1}, "serving_side") * wide("init_vel")
    return {
        "side_ok": (F.col("round_no") % 2 == 1) == (F.col("serving_side") == "1P"),
        "position_ok": ball_on_paddle(game),
        "speed_ok": (F.abs(wide("ball_vx")) == F.col("init_vel"))
        & (F.col("ball_vy") == expected_vy),
    }


def is_valid_serve(game: Rules = CURRENT) -> Column:
    return F.when(is_serve(), reduce(operator.and_, serve_checks(game).values()))


def paddle_step(side: str) -> Column:
    return frame_delta(f"platform_{side.lower()}_x")


def commanded_step(reply: Column, paddle_x: Column, game: Rules = CURRENT) -> Column:
    """Return the displacement that ``reply`` requests for a paddle at ``paddle_x``, or null if there is no reply."""
    return (
        F.when((reply == rules.MOVE_LEFT) & (paddle_x > 0), -game.paddle_speed)
        .when(
            (reply == rules.MOVE_RIGHT) & (paddle_x < game.paddle_max_x),
            game.paddle_speed,
        )
        .when(reply.isNotNull(), 0)
    )


def expected_paddle_step(side: str, game: Rules = CURRENT) -> Column:
    """Return the displacement requested by the side's reply to the previous frame, or null if none was logged."""
    return commanded_step(
        F.col(f"reply_{side.lower()}"), F.col(f"prev_platform_{side.lower()}_x"), game
    )


def is_blocker_at_wall(col_name: str = "blocker_x", game: Rules = CURRENT) -> Column:
    return F.col(col_name).isin(0, game.blocker_max_x)


def is_valid_blocker_motion(game: Rules = CURRENT) -> Column:
    """Check that the blocker stays in bounds, moves at constant speed and reverses only at a wall.

    Requires ``prev2_blocker_x``. The blocker spawns off court, is placed at the left wall in frame 1 and may remain
    there in frame 2.
    """
    frame = F.col("frame")
    x = F.col("blocker_x")
    step = frame_delta("blocker_x")
    has_valid_speed = (F.abs(step) == game.blocker_speed) | (
        (frame == 2) & (step == 0) & (x == 0)
    )
    prev_step = F.when(frame > 2, wide("prev_blocker_x") - F.col("prev2_blocker_x"))
    reverses_early = have_opposite_signs(step, prev_step).eqNullSafe(
        True
    ) & ~is_blocker_at_wall("prev_blocker_x", game)
    is_applicable = is_hard() & (frame >= 2) & step.isNotNull()
    return F.when(
        is_applicable,
        x.between(0, game.blocker_max_x) & has_valid_speed & ~reverses_early,
    )


def speedup_number(game: Rules = CURRENT) -> Column:
    """Return the 1-based number, counted from the serve, of the speed-up due on this frame, or null if none is due."""
    frames_since_serve = wide("frame") - F.col("serve_frame")
    is_due = (frames_since_serve > 0) & (frames_since_serve % game.speedup_period == 0)
    return F.when(is_due, (frames_since_serve / game.speedup_period).cast("int"))


def expected_speed(game: Rules = CURRENT) -> Column:
    return wide("init_vel") + speedup_number(game)


def is_valid_speedup(game: Rules = CURRENT) -> Column:
    """Check the vertical speed at a speed-up. The horizontal speed is ignored because slices also change it."""
    return vertical_speed() == expected_speed(game)
