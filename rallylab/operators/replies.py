"""Normalize, join and aggregate the replies that agents and human players sent for each frame."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallylab import rules
from rallylab.functions.chunks import (
    CHUNK_KEY,
    get_chunk_column,
    chunk_id,
    count_set_bits,
    in_mask,
    seq_mask,
    mask_difference,
)
from rallylab.functions.commands import command, command_from_keys, classify_reply
from rallylab.functions.court import is_live
from rallylab.functions.sides import explode_sides, side_column
from rallylab.operators.sequences import (
    join_chunks,
    with_running_aggregates,
    run_length,
    run_length_encode,
    explode_bitmask,
)
from rallylab.operators.settings import AGENT_COLUMNS, with_agent_name, with_settings


def _filter_valid_sides(df: DataFrame) -> DataFrame:
    return df.where(F.col("side").isin(*rules.SIDES))


def normalize_replies(actions: DataFrame) -> DataFrame:
    """Deduplicate replies, normalize each to the command the game executes, and add ``reply_kind``."""
    raw_reply = F.col("action")
    normalized_cols = command(raw_reply).alias("action"), classify_reply(
        raw_reply
    ).alias("reply_kind")
    masks_df = actions.groupBy("match_id", chunk_id(), "side", *normalized_cols).agg(
        seq_mask().alias("mask")
    )
    return explode_bitmask(masks_df, "mask").select(
        "match_id", "seq", "side", "action", "reply_kind"
    )


def key_presses_to_replies(key_presses: DataFrame) -> DataFrame:
    """Convert key presses to the reply schema, so that human players can be processed like agents."""
    return (
        _filter_valid_sides(key_presses)
        .withColumn("action", command_from_keys())
        .drop("keymap", "pressed")
    )


def with_replies(
    df: DataFrame, actions: DataFrame, *, to_previous: bool = False, name: str = "reply"
) -> DataFrame:
    """Add ``<name>_1p`` and ``<name>_2p``: each side's command for the row's frame, or null if it did not reply.

    With ``to_previous``, use the replies to the previous frame, which take effect in the current one.
    Replies are joined as one bitmask per chunk, side and command rather than as individual rows.
    """
    mask_names = {
        (side, action): f"_{side}_{action}"
        for side in rules.SIDES
        for action in rules.COMMANDS
    }
    commands_df = actions.withColumn("action", command(F.col("action")))
    if to_previous:
        commands_df = commands_df.withColumn("seq", F.try_add("seq", F.lit(1))).drop(
            "chunk"
        )
    masks_df = commands_df.groupBy("match_id", get_chunk_column(commands_df)).agg(
        *[
            seq_mask((F.col("side") == side) & (F.col("action") == action)).alias(
                mask_name
            )
            for (side, action), mask_name in mask_names.items()
        ]
    )

    def decode_reply(side: str) -> Column:
        return F.coalesce(
            *[
                F.when(in_mask(mask_names[side, action]), action)
                for action in rules.COMMANDS
            ]
        )

    reply_cols = {f"{name}_{side.lower()}": decode_reply(side) for side in rules.SIDES}
    return join_chunks(df, masks_df).withColumns(reply_cols).drop(*mask_names.values())


def compute_reply_coverage(
    frames: DataFrame, actions: DataFrame, key_presses: DataFrame
) -> DataFrame:
    """Count answered and unanswered live frames, and invalid and orphan replies, per match and side."""

    def build_side_masks(df: DataFrame, **conditions: Column) -> DataFrame:
        masks = [
            seq_mask((F.col("side") == side) & condition).alias(
                f"{name}_{side.lower()}"
            )
            for name, condition in conditions.items()
            for side in rules.SIDES
        ]
        return (
            _filter_valid_sides(df)
            .groupBy("match_id", get_chunk_column(df))
            .agg(*masks)
        )

    masks_df = (
        frames.groupBy("match_id", get_chunk_column(frames))
        .agg(seq_mask().alias("logged"), seq_mask(is_live()).alias("live"))
        .join(
            build_side_masks(
                actions,
                reply=F.lit(True),
                junk=classify_reply(F.col("action")) != "command",
            ),
            CHUNK_KEY,
            "full",
        )
        .join(build_side_masks(key_presses, key=F.lit(True)), CHUNK_KEY, "full")
        .fillna(0)
        .withColumn("side", explode_sides())
    )
    live_mask = F.col("live")
    reply_mask = side_column("reply_{}")
    key_press_mask = side_column("key_{}")
    counts_df = masks_df.groupBy("match_id", "side").agg(
        count_set_bits(live_mask).alias("live_frames"),
        count_set_bits(live_mask.bitwiseAND(reply_mask)).alias("replied"),
        count_set_bits(
            mask_difference(live_mask, reply_mask).bitwiseAND(key_press_mask)
        ).alias("keyed"),
        count_set_bits(
            mask_difference(live_mask, reply_mask.bitwiseOR(key_press_mask))
        ).alias("unanswered"),
        count_set_bits(live_mask.bitwiseAND(side_column("junk_{}"))).alias(
            "invalid_replies"
        ),
        count_set_bits(mask_difference(reply_mask, F.col("logged"))).alias(
            "orphan_replies"
        ),
    )
    return counts_df.withColumn(
        "coverage", F.try_divide(F.col("replied") + F.col("keyed"), "live_frames")
    )


def command_runs_per_match(actions: DataFrame) -> DataFrame:
    """Summarize runs of consecutive frames per match, side and command, counting those followed by the opposite move."""
    player_key = ["match_id", "side"]
    command_key = [*player_key, "action"]
    segments_df = run_length_encode(
        _filter_valid_sides(actions), "side", command(F.col("action")).alias("action")
    )

    # Gaps and islands: segments of one run share the same difference between last_seq and the command's running count.
    cumulative_df = with_running_aggregates(
        segments_df, command_key, "first_seq", sums={"so_far": run_length()}
    )
    runs_df = cumulative_df.groupBy(
        *command_key, (F.col("last_seq") - (F.col("so_far") - 1)).alias("run")
    ).agg(F.sum(run_length()).alias("length"), F.max("last_seq").alias("last_seq"))

    opposite_move = F.when(
        F.col("action") == rules.MOVE_LEFT, rules.MOVE_RIGHT
    ).otherwise(rules.MOVE_LEFT)
    reversals_df = segments_df.where(F.col("action").isin(*rules.MOVES)).select(
        *player_key,
        opposite_move.alias("action"),
        F.try_subtract("first_seq", F.lit(1)).alias("last_seq"),
        F.lit(True).alias("reversed"),
    )
    return (
        runs_df.join(reversals_df, [*command_key, "last_seq"], "left")
        .groupBy(*command_key)
        .agg(
            F.count("*").alias("runs"),
            F.sum("length").alias("replies"),
            F.max("length").alias("max_length"),
            F.count("reversed").alias("reversals"),
        )
    )


def command_runs_per_agent(actions: DataFrame, settings: DataFrame) -> DataFrame:
    """Aggregate run counts, run lengths and reversals per agent and command."""
    return (
        with_agent_name(
            with_settings(command_runs_per_match(actions), settings, *AGENT_COLUMNS)
        )
        .groupBy("agent", "action")
        .agg(
            F.sum("runs").alias("runs"),
            F.sum("replies").alias("replies"),
            (F.sum("replies") / F.sum("runs")).alias("mean_length"),
            F.max("max_length").alias("max_length"),
            F.sum("reversals").alias("reversals"),
        )
    )
