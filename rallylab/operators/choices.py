"""Audit serves against player commands, and test the game's random choices for bias."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rallylab import rules
from rallylab.functions.court import is_hard
from rallylab.functions.sides import side_column
from rallylab.operators.replies import key_presses_to_replies, with_replies
from rallylab.operators.rounds import steps
from rallylab.operators.settings import with_settings_skew_safe
from rallylab.schemas import FRAME_KEY

ILLEGAL = "ILLEGAL"

# The legal outcomes of each choice and its chi-square critical value at the 0.001 significance level.
CHOICE_SPECS = {
    "blocker_spawn": ([*map(str, rules.BLOCKER_SPAWN_XS)], 27.877),
    "blocker_direction": (["LEFT", "RIGHT"], 10.828),
    "forced_serve": (["LEFT", "RIGHT"], 10.828),
}


def serve_commands(
    frames: DataFrame, actions: DataFrame, key_presses: DataFrame
) -> DataFrame:
    """Return one row with a ``verdict`` for each frame in which the ball was served or should have been.

    The command is the serving player's reply to the previous frame, falling back to their key presses.
    """
    steps_df = steps(
        frames, "ball_served", "ball_vx", F.col("serving_side").alias("server")
    )
    steps_df = steps_df.where(
        ~F.col("prev_ball_served") & F.col("server").isin(*rules.SIDES)
    )
    logs = {"reply": actions, "keys": key_presses_to_replies(key_presses)}
    for source, log in logs.items():
        steps_df = with_replies(steps_df, log, to_previous=True, name=source)
    commands_by_source = {
        source: side_column(source + "_{}", "server") for source in logs
    }

    command = F.coalesce(*commands_by_source.values())
    is_served = F.col("ball_served")
    is_serve_command = command.isin(*rules.SERVES)
    actual_serve = F.when(F.col("ball_vx") < 0, rules.SERVE_TO_LEFT).when(
        F.col("ball_vx") > 0, rules.SERVE_TO_RIGHT
    )
    verdict = (
        F.when(~is_served, "IGNORED")
        .when(command.isNull(), "UNKNOWN")
        .when(command == actual_serve, "OK")
        .when(is_serve_command, "WRONG_WAY")
        .when(F.col("frame") >= rules.FORCED_SERVE_FRAME, "FORCED")
        .otherwise("UNASKED")
    )
    return steps_df.where(is_served | is_serve_command).select(
        *("match_id", "seq", "frame", "server"),
        command.alias("command"),
        F.coalesce(
            *[
                F.when(value.isNotNull(), source)
                for source, value in commands_by_source.items()
            ]
        ).alias("command_source"),
        "ball_vx",
        verdict.alias("verdict"),
    )


def _choice_columns(choice: Column, outcome: Column) -> list[Column | str]:
    return [
        "match_id",
        "seq",
        choice.alias("choice"),
        F.coalesce(outcome, F.lit(ILLEGAL)).alias("outcome"),
    ]


def extract_random_choices(
    frames: DataFrame, actions: DataFrame, key_presses: DataFrame, settings: DataFrame
) -> DataFrame:
    """Return ``match_id``, ``seq``, ``choice`` and ``outcome`` for every random choice observed in the frames.

    In frame 1 the blocker is placed at the left wall and reverses direction. Its initial direction is therefore
    inferred from frame 2: left if it has moved, right if it has not.
    """
    blocker_x = F.col("blocker_x")
    is_spawn_frame = F.col("frame") == 0
    early_frames_df = (
        frames.where(F.col("frame").isin(0, 2))
        .select(*FRAME_KEY, "frame", "blocker_x", "blocker_y")
        .dropna()
    )
    spawn_position = F.when(
        blocker_x.isin(*rules.BLOCKER_SPAWN_XS), blocker_x.cast("string")
    )
    initial_direction = F.when(blocker_x == rules.BLOCKER_SPEED, "LEFT").when(
        blocker_x == 0, "RIGHT"
    )
    blocker_cols = _choice_columns(
        F.when(is_spawn_frame, "blocker_spawn").otherwise("blocker_direction"),
        F.when(
            F.col("blocker_y") == rules.BLOCKER_Y,
            F.when(is_spawn_frame, spawn_position).otherwise(initial_direction),
        ),
    )
    serve_cols = _choice_columns(
        F.lit("forced_serve"),
        F.when(F.col("ball_vx") < 0, "LEFT").when(F.col("ball_vx") > 0, "RIGHT"),
    )

    blockers_df = with_settings_skew_safe(
        early_frames_df.distinct(), settings, "difficulty", log=early_frames_df
    ).where(is_hard())
    late_frames_df = frames.where(F.col("frame") >= rules.FORCED_SERVE_FRAME - 1)
    forced_serves_df = serve_commands(late_frames_df, actions, key_presses).where(
        F.col("verdict") == "FORCED"
    )
    return blockers_df.select(*blocker_cols).union(forced_serves_df.select(*serve_cols))


def compute_chi_square(observations: DataFrame) -> DataFrame:
    """Return observed and expected counts per choice and outcome (zeros included), with each choice's chi-square."""
    cells = [
        F.struct(
            F.lit(choice).alias("choice"),
            F.lit(outcome).alias("outcome"),
            F.lit(critical_value).alias("limit"),
        )
        for choice, (outcomes, critical_value) in CHOICE_SPECS.items()
        for outcome in (*outcomes, ILLEGAL)
    ]
    all_cells_df = observations.sparkSession.range(1, numPartitions=1).select(
        F.inline(F.array(*cells))
    )
    counts_df = observations.groupBy("choice", "outcome").agg(
        F.count("*").alias("observed")
    )
    is_legal = F.col("outcome") != ILLEGAL
    choice_window = Window.partitionBy("choice")
    observed = F.col("observed")
    expected = F.col("expected")
    return (
        all_cells_df.join(counts_df, ["choice", "outcome"], "left")
        .fillna(0, "observed")
        .withColumn(
            "expected",
            F.when(
                is_legal, F.avg(F.when(is_legal, observed)).over(choice_window)
            ).otherwise(0.0),
        )
        .withColumn(
            "chi_square",
            F.sum(F.try_divide(F.pow(observed - expected, 2), expected)).over(
                choice_window
            ),
        )
        .withColumn("biased", F.col("chi_square") > F.col("limit"))
        .drop("limit")
    )
