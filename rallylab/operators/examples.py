"""Training examples: frames labelled with commands, their features, and the train/validation split."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallylab.functions.commands import rule_command
from rallylab.functions.court import (
    expected_status,
    is_hard,
    is_live,
    predict_landing_x_for_side,
)
from rallylab.functions.sides import explode_sides, side_column
from rallylab.operators.releases import RELEASE, RuleBook
from rallylab.operators.replies import with_replies
from rallylab.operators.sequences import deduplicate_by_seq
from rallylab.operators.settings import select_settings_for_log, with_settings_skew_safe
from rallylab.rules import ALIVE, CURRENT, RESET, Rules
from rallylab.schemas import FRAME_VALUES

FEATURES = (
    "ball_x",
    "ball_y",
    "ball_vx",
    "ball_vy",
    "platform_x",
    "blocker_x",
    "blocker_y",
    "pred_landing_x",
)
FEATURE_INPUTS = (
    "ball_x",
    "ball_y",
    "ball_vx",
    "ball_vy",
    "platform_1p_x",
    "platform_2p_x",
    "blocker_x",
    "blocker_y",
)
RULE_INPUTS = (*FEATURE_INPUTS, "ball_served", "serving_side")
TRAIN, VALIDATION = "train", "validation"
TRAIN_PERCENT = 80
BY_MATCH, BY_STATE = ("match_id",), FEATURES[:-1]


def filter_live_frames(frames: DataFrame) -> DataFrame:
    """Keep the frames on which agents choose an action. Apply after round detection, as this drops round outcomes."""
    return frames.where(is_live())


def label_with_replies(
    frames: DataFrame,
    *reply_logs: DataFrame,
    columns: tuple[str, ...] = FRAME_VALUES,
    tasks: int = 0,
) -> DataFrame:
    """Return one row per live frame and side that replied to it, with the command as ``action``.

    Earlier ``reply_logs`` take precedence if several have a reply. For ``tasks``, see :func:`deduplicate_by_seq`.
    """
    df = deduplicate_by_seq(filter_live_frames(frames), *columns, tasks=tasks)
    prefixes = [f"reply{index}" for index in range(len(reply_logs))]
    for prefix, log in zip(prefixes, reply_logs):
        df = with_replies(df, log, name=prefix)
    replies = {
        side: F.coalesce(*[f"{prefix}_{side.lower()}" for prefix in prefixes])
        for side in ("1P", "2P")
    }
    side_actions = F.array(
        *[
            F.struct(F.lit(side).alias("side"), reply.alias("action"))
            for side, reply in replies.items()
        ]
    )
    return df.select("match_id", "seq", *columns, F.inline(side_actions)).where(
        F.col("action").isNotNull()
    )


def label_with_rule(
    frames: DataFrame,
    dead_zone: int = 5,
    columns: tuple[str, ...] = FRAME_VALUES,
    tasks: int = 0,
) -> DataFrame:
    """Return two rows per live frame, with the command of the follow-the-landing-point baseline as ``action``.

    ``columns`` must include ``RULE_INPUTS``. For ``tasks``, see :func:`deduplicate_by_seq`.
    """
    df = deduplicate_by_seq(
        filter_live_frames(frames), *columns, tasks=tasks
    ).withColumn("side", explode_sides())
    return df.select(
        "match_id", "seq", *columns, "side", rule_command(dead_zone).alias("action")
    )


def with_features(
    df: DataFrame,
    side_col: str = "side",
    game: Rules = CURRENT,
    blocker_as_logged: bool = False,
) -> DataFrame:
    """Add the ``FEATURES`` for the side in ``side_col``, derived from ``FEATURE_INPUTS`` and ``difficulty``.

    Training and prediction share this function to avoid training/serving skew. With ``blocker_as_logged``, the
    ``difficulty`` column is not required.
    """
    has_blocker = F.lit(True) if blocker_as_logged else is_hard()
    blocker_cols = {
        name: F.coalesce(F.when(has_blocker, F.col(name)), F.lit(0))
        for name in ("blocker_x", "blocker_y")
    }
    return df.withColumns(
        {
            "platform_x": side_column("platform_{}_x", side_col),
            **blocker_cols,
            "pred_landing_x": predict_landing_x_for_side(side_col, game),
        }
    )


def label_by_release(
    frames: DataFrame, settings: DataFrame, rule_book: RuleBook
) -> DataFrame:
    """Return two rows per frame, with the status, landing point and baseline command under its match's rule version."""
    game = rule_book.rules()
    deduped_df = deduplicate_by_seq(
        frames, *FEATURE_INPUTS, "ball_served", "serving_side"
    )
    sides_df = with_settings_skew_safe(
        deduped_df, rule_book.date(settings), RELEASE, log=frames
    ).withColumn("side", explode_sides())
    expected_df = sides_df.withColumns(
        {
            "expected_status": expected_status(game),
            "pred_landing_x": predict_landing_x_for_side(game=game),
        }
    )
    live_command = F.when(
        F.col("expected_status") == ALIVE,
        rule_command(aim=F.col("pred_landing_x"), game=game),
    )
    action = live_command.otherwise(RESET).alias("action")
    return expected_df.select(
        "match_id",
        "seq",
        "side",
        rule_book.version(),
        "expected_status",
        "pred_landing_x",
        action,
    )


def build_frame_features(
    frames: DataFrame,
    settings: DataFrame,
    *columns: Column | str,
    with_settings: tuple[str, ...] = (),
) -> DataFrame:
    """Return one row per frame and ``side``, with its features, ``columns``, ``difficulty`` and any extra settings."""
    deduped_df = deduplicate_by_seq(frames, *FEATURE_INPUTS, *columns)
    joined_df = with_settings_skew_safe(
        deduped_df, settings, "difficulty", *with_settings, log=frames
    )
    return with_features(joined_df.withColumn("side", explode_sides()))


def with_split(
    df: DataFrame,
    train_percent: int = TRAIN_PERCENT,
    seed: int = 0,
    key: Sequence[str] = BY_MATCH,
) -> DataFrame:
    """Add the hash ``bucket`` (0 to 99) of the ``key`` columns and the resulting ``split``.

    Splitting by match prevents data leakage, since consecutive frames are nearly identical. If match IDs are
    unavailable, ``BY_STATE`` at least keeps examples with identical features in the same split.
    """
    return _assign_split(df, _hash_bucket(seed, key), train_percent)


def with_difficulty_and_split(
    df: DataFrame, settings: DataFrame, log: DataFrame
) -> DataFrame:
    """Add ``difficulty`` and the default :func:`with_split` columns to rows from ``log``, hashing once per settings row."""
    split_settings_df = with_split(select_settings_for_log(settings, log, "difficulty"))
    return _assign_split(
        with_settings_skew_safe(df, split_settings_df, "difficulty", "bucket", log=log),
        F.coalesce("bucket", _hash_bucket()),
    )


def _hash_bucket(seed: int = 0, key: Sequence[str] = BY_MATCH) -> Column:
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.concat_ws(",", *key)))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % 100).cast("int")


def _assign_split(
    df: DataFrame, bucket: Column, train_percent: int = TRAIN_PERCENT
) -> DataFrame:
    split = F.when(F.col("bucket") < train_percent, TRAIN).otherwise(VALIDATION)
    return df.withColumn("bucket", bucket).withColumn("split", split)
