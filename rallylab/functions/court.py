"""Expressions computed from a single frame: game status and ball trajectory."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rallylab import rules
from rallylab.functions.numbers import wide
from rallylab.functions.sides import select_by_side
from rallylab.rules import CURRENT, Rules


def is_live() -> Column:
    """Return whether the frame is in play, so agents must choose a command."""
    return F.col("status") == rules.ALIVE


def is_hard() -> Column:
    """Return whether the match is on hard difficulty, which adds a blocker."""
    return F.col("difficulty") == rules.HARD


def vertical_speed() -> Column:
    return F.abs(wide("ball_vy"))


def expected_status(game: Rules = CURRENT) -> Column:
    """Derive the status from the ball's position and velocity.

    A win takes precedence over a draw, which requires both velocity components to exceed the draw speed.
    """
    slower_component = F.least(F.abs(wide("ball_vx")), vertical_speed())
    return (
        F.when(F.col("ball_y") > game.ball_out_y["1P"], rules.WIN["2P"])
        .when(F.col("ball_y") < game.ball_out_y["2P"], rules.WIN["1P"])
        .when(slower_component > game.draw_speed, rules.DRAW)
        .otherwise(rules.ALIVE)
    )


def predict_landing_x(
    target_y: Column, width: int = rules.COURT_WIDTH, height: int = rules.COURT_HEIGHT
) -> Column:
    """Predict the x at which the ball next reaches ``target_y``, modelled as a point that only bounces off the four walls.

    Reflections are unfolded into a straight line, which is mapped back onto the court with a modulo. All terms are
    scaled by the vertical speed and stay integers until the final division, so thresholds on the result are exact.
    """
    x, y, vx, vy = map(wide, ("ball_x", "ball_y", "ball_vx", "ball_vy"))
    y_distance = (
        F.when((target_y - y) * vy >= 0, F.abs(target_y - y))
        .when(vy > 0, 2 * height - y - target_y)
        .otherwise(y + target_y)
    )
    y_speed = F.abs(vy)
    unfolded_x = F.pmod(x, F.lit(2 * width)) * y_speed + vx * y_distance
    scaled_width = y_speed * width
    return F.when(vy == 0, x.cast("double")).otherwise(
        (scaled_width - F.abs(F.pmod(unfolded_x, 2 * scaled_width) - scaled_width))
        / y_speed
    )


def predict_landing_x_for_side(side_col: str = "side", game: Rules = CURRENT) -> Column:
    """Apply :func:`predict_landing_x` at the paddle height of the side in ``side_col``."""
    return predict_landing_x(
        select_by_side(game.paddle_y, side_col), game.court_width, game.court_height
    )


def frames_to_paddle(side_col: str = "side") -> Column:
    """Return the number of frames until an incoming ball reaches the side's paddle, or 0 if it has no vertical speed."""
    y_distance = F.abs(select_by_side(rules.BALL_REST_Y, side_col) - wide("ball_y"))
    return F.coalesce(F.ceil(F.try_divide(y_distance, vertical_speed())), F.lit(0))


def predict_ball_x(num_frames: Column) -> Column:
    """Predict the ball's x after ``num_frames``, using its real width and stopping it at a wall until the next frame."""
    x_speed = F.greatest(F.abs(wide("ball_vx")), F.lit(1))
    is_moving_right = F.col("ball_vx") > 0
    frames_to_wall = F.ceil(
        F.when(is_moving_right, rules.BALL_MAX_X - wide("ball_x")).otherwise(
            wide("ball_x")
        )
        / x_speed
    )
    frames_per_crossing = F.ceil(rules.BALL_MAX_X / x_speed)
    distance_from_wall = (
        F.pmod(num_frames - frames_to_wall, frames_per_crossing) * x_speed
    )
    is_leaving_right_wall = (
        F.floor((num_frames - frames_to_wall) / frames_per_crossing) % 2 == 0
    ) == is_moving_right
    return (
        F.when(
            (num_frames < frames_to_wall) | (F.col("ball_vx") == 0),
            wide("ball_x") + num_frames * wide("ball_vx"),
        )
        .when(is_leaving_right_wall, rules.BALL_MAX_X - distance_from_wall)
        .otherwise(distance_from_wall)
    )
