"""Batch inference on frames with trained forests."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallylab import rules
from rallylab.functions.sides import explode_sides
from rallylab.learning.features import FrameFeatures
from rallylab.learning.forests import Forests
from rallylab.learning.packed import PackedForest
from rallylab.operators.examples import FEATURES
from rallylab.operators.relational import (
    estimate_size_bytes,
    join_lookup,
    estimate_num_partitions,
)
from rallylab.schemas import FRAME_KEY
from rallylab.workspace import run_concurrently, materialize

# In this sort order, consecutive rows mostly take the same paths through the trees, which improves CPU cache locality.
_STATE_SORT_COLUMNS = (
    "side",
    "ball_vy",
    "ball_vx",
    "platform_x",
    "pred_landing_x",
    "ball_y",
    "ball_x",
    "blocker_x",
)
# This sort order makes frames with the same state adjacent. The frame key lets a skewed state span several partitions.
_FRAME_SORT_COLUMNS = (
    "ball_vy",
    "ball_vx",
    "ball_y",
    "ball_x",
    "blocker_x",
    "platform_1p_x",
    "platform_2p_x",
    *FRAME_KEY,
)
_STATE_COLUMNS = ("side", *FEATURES)
_DECISION_COLUMNS = ("match_id", "seq", "side", "live")
_STORED_BYTES_PER_TASK = 4 << 20


def all_packed(forests: Forests) -> bool:
    """Return whether every forest is a :class:`PackedForest`.

    Packed forests are cheap for a task to load and score duplicate rows within a batch only once.
    """
    return all(isinstance(model.stages[-1], PackedForest) for model in forests.values())


def _add_prediction(
    df: DataFrame,
    forests: Forests,
    output_col: str,
    condition: Column,
    of_frames: bool = False,
) -> DataFrame:
    """Add the predicted command as ``output_col`` and the number of trees evaluated as ``<output_col>_trees``."""
    df = df.withColumns(
        {output_col: F.lit(None).cast("string"), f"{output_col}_trees": F.lit(0)}
    )
    column_updates = {
        output_col: F.coalesce(output_col, "command"),
        f"{output_col}_trees": F.col(f"{output_col}_trees") + F.col("trees_walked"),
    }
    for side, model in forests.items():
        _, assembler, forest = model.stages
        vote = forest.vote_on_frames if of_frames else forest.vote
        scored_df = vote(assembler.transform(df), condition & (F.col("side") == side))
        df = scored_df.withColumns(column_updates).select(*df.columns)
    return df


def predict(df: DataFrame, *drop_columns: str, **forests: Forests) -> DataFrame:
    """Add a column per keyword with the command predicted by the forest for each row's ``side``; null if it has none.

    ``df`` must have the feature columns and should be materialized. ``<keyword>_trees`` is the number of trees
    evaluated. Every task has to deserialize its job's forests, so each side is scored in a separate job with a few
    large partitions. ``drop_columns`` are neither carried through scoring nor materialized with the result.
    """
    spark = df.sparkSession
    sides = [
        side
        for side in rules.SIDES
        if any(side in models for models in forests.values())
    ]
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        estimate_size_bytes(df) / _STORED_BYTES_PER_TASK,
    )

    def score(subset_df: DataFrame, *target_sides: str) -> DataFrame:
        for name, models in forests.items():
            subset_df = _add_prediction(
                subset_df,
                {side: models[side] for side in target_sides if side in models},
                name,
                F.lit(True),
            )
        return subset_df.drop(*drop_columns)

    def score_side(side: str) -> DataFrame:
        side_df = df.where(F.col("side") == side).repartitionByRange(
            math.ceil(num_partitions / len(sides)), *_STATE_SORT_COLUMNS
        )
        return materialize(
            score(side_df.sortWithinPartitions(*_STATE_SORT_COLUMNS), side)
        )

    unscored_df = score(df.where(~F.col("side").isin(sides)))
    return reduce(
        DataFrame.union, run_concurrently(spark, score_side, sides), unscored_df
    )


def get_feature_transformer(forests: Forests) -> FrameFeatures:
    """Return the feature transformer that the forests were trained with, configured for rows of either side."""
    return next(
        (model.stages[0] for model in forests.values()), FrameFeatures()
    ).for_side(None)


def _build_side_features(forests: Forests, frames: DataFrame) -> DataFrame:
    return get_feature_transformer(forests).transform(
        frames.withColumn("side", explode_sides())
    )


def _select_replies(scored_df: DataFrame) -> DataFrame:
    landing_x, action = (
        F.when(F.col("live"), F.col(name)) for name in ("pred_landing_x", "action")
    )
    return scored_df.select(
        *_DECISION_COLUMNS,
        landing_x.alias("pred_landing_x"),
        action.otherwise(rules.RESET).alias("action"),
    )


def predict_actions(frames: DataFrame, forests: Forests) -> DataFrame:
    """Return each side's action for each frame: the predicted command if the frame is ``live``, RESET otherwise.

    Frames are scored within their existing partitions in a single pass, with no shuffle or materialization.
    """
    features_df = (
        _build_side_features(forests, frames)
        .select(*_DECISION_COLUMNS, *FEATURES)
        .sortWithinPartitions(*_STATE_SORT_COLUMNS)
    )
    return _select_replies(
        _add_prediction(features_df, forests, "action", F.col("live"), of_frames=True)
    )


def repartition_by_state(frames: DataFrame, log: DataFrame) -> DataFrame:
    """Range-partition frames to co-locate identical states in partitions of bounded size.

    ``log`` determines the partition count. It should have as many rows as ``frames`` and be cheap to count.
    """
    return frames.repartitionByRange(estimate_num_partitions(log), *_FRAME_SORT_COLUMNS)


def predict_with_pipelines(frames: DataFrame, forests: Forests) -> DataFrame:
    """Score raw frames with the full pipeline of each side that has one, returning the ``actions`` table schema.

    Pipelines are only called through ``transform``, so each builds the features that it was saved with. ``frames``
    should be materialized. For packed forests, frames are sorted by state to avoid rescoring duplicates.
    """
    spark = frames.sparkSession
    is_packed = all_packed(forests)
    if is_packed:
        frames = repartition_by_state(frames, log=frames).sortWithinPartitions(
            *_FRAME_SORT_COLUMNS
        )
    prediction_dfs = [
        model.transform(frames).select("match_id", "seq", "side", "command")
        for model in forests.values()
    ]
    empty_df = spark.createDataFrame(
        [], "match_id bigint, seq bigint, side string, action string"
    )
    return reduce(
        DataFrame.union,
        (
            prediction_dfs
            if is_packed
            else run_concurrently(spark, materialize, prediction_dfs)
        ),
        empty_df,
    )


def predict_actions_by_state(frames: DataFrame, forests: Forests) -> DataFrame:
    """Return the same result as :func:`predict_actions`, scoring each distinct state only once.

    Tree traversal costs far more than a shuffle, so this is faster for full logs, where states repeat often. Packed
    forests only need duplicates to be adjacent, so their predictions do not have to be joined back to the frames.
    """
    if all_packed(forests):
        materialized_df = materialize(frames)
        return predict_actions(
            repartition_by_state(materialized_df, log=materialized_df), forests
        )
    features_df = materialize(
        _build_side_features(forests, frames).select(*_DECISION_COLUMNS, *FEATURES)
    )
    predictions = predict(
        materialize(features_df.where("live").select(*_STATE_COLUMNS).distinct()),
        action=forests,
    )
    return _select_replies(
        join_lookup(features_df, predictions, _STATE_COLUMNS, spread_by="seq")
    )
