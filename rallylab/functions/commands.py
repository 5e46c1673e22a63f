"""Expressions that derive commands from agent replies, key presses or the rule-based baseline."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rallylab import rules
from rallylab.functions.court import predict_landing_x_for_side
from rallylab.functions.sides import side_column
from rallylab.rules import CURRENT, Rules


def command(reply: Column) -> Column:
    """Normalize a reply to the command that the game executes. Unrecognized replies map to NONE."""
    return F.when(reply.isin(*rules.COMMANDS), reply).otherwise(rules.NONE)


def command_index(command_name: Column) -> Column:
    """Return the index of a command in ``rules.COMMANDS``, which is also its class label."""
    return (F.array_position(F.lit(list(rules.COMMANDS)), command_name) - 1).cast("int")


def command_from_index(index: Column) -> Column:
    return F.get(F.lit(list(rules.COMMANDS)), index.cast("int"))


def classify_reply(reply: Column) -> Column:
    return (
        F.when(reply.isNull(), "missing")
        .when(reply.isin(*rules.COMMANDS), "command")
        .when(reply == rules.RESET, "reset")
        .otherwise("invalid")
    )


def command_from_keys() -> Column:
    """Map the keys in ``pressed`` to a command, using the key bindings for the row's ``side`` and ``keymap``."""

    def first_pressed_command(key_bindings: dict[str, str]) -> Column:
        candidates = [
            F.when(F.array_contains("pressed", key), name)
            for key, name in key_bindings.items()
        ]
        return F.coalesce(*candidates, F.lit(rules.NONE))

    return (
        F.when(F.col("side") == "2P", first_pressed_command(rules.KEYS_2P))
        .when(F.col("keymap") == "local", first_pressed_command(rules.KEYS_1P_LOCAL))
        .otherwise(first_pressed_command(rules.KEYS_1P_AGENT))
    )


def rule_command(
    dead_zone: int = 5, aim: Column | None = None, game: Rules = CURRENT
) -> Column:
    """Return the baseline command for the row's ``side``: serve immediately, then track the landing point or ``aim``."""
    serve_command = F.when(
        F.col("ball_x") >= game.midcourt_ball_x, rules.SERVE_TO_LEFT
    ).otherwise(rules.SERVE_TO_RIGHT)
    pre_serve_command = F.when(
        F.col("side") == F.col("serving_side"), serve_command
    ).otherwise(rules.NONE)
    offset = (
        (predict_landing_x_for_side(game=game) if aim is None else aim)
        - side_column("platform_{}_x")
        - game.paddle_centre
    )
    return (
        F.when(~F.col("ball_served"), pre_serve_command)
        .when(offset < -dead_zone, rules.MOVE_LEFT)
        .when(offset > dead_zone, rules.MOVE_RIGHT)
        .otherwise(rules.NONE)
    )
