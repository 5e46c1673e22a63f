"""Training of one random forest per side to predict a command from a frame.

A fully grown tree is about as large as its training set, so trees trained on the full dataset would not fit in a task.
The examples are therefore hash-partitioned into disjoint *shards*, the trees are distributed across the shards, and
the sub-forests are fitted in parallel. The resulting ensemble covers every example and predicts by voting.

Sides with few examples are fitted with MLlib, and inference runs in the JVM. Above ``MOST_FOR_MLLIB`` examples, MLlib's
tree nodes would overload the driver, so a :class:`~rallylab.learning.packed.PackedForest` is fitted instead.
"""

import math
from collections.abc import Sequence
from copy import copy
from dataclasses import asdict, dataclass, replace
from itertools import accumulate, chain, pairwise
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallylab import rules
from rallylab.functions.commands import command_index
from rallylab.learning.features import FrameFeatures
from rallylab.learning.packed import ShardAssignment, PackedForest
from rallylab.learning.voting import VotingForest
from rallylab.operators.examples import BY_MATCH, FEATURES, TRAIN, with_split
from rallylab.workspace import run_concurrently, materialize, small_job_concurrency

# Maps each side to a pipeline of FrameFeatures, a VectorAssembler and a Forest.
Forests = dict[str, PipelineModel]

MOST_FOR_MLLIB = 1 << 16

_TREES_PER_SUBFOREST = 25
_INITIAL_SHARDS = 8
# With this many bootstrap samples, fewer than one example in a million is never sampled.
_MIN_TREES_FOR_BOOTSTRAP = 14
_MAX_SINGLE_TASK_ROWS = 20_000
_REPEAT_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters for training a forest.

    By default, trees grow until their leaves are pure or they reach depth 30, the MLlib maximum, and 256 bins give
    pixel resolution across the court's width. The first eight shards hold up to ``shard_examples`` each. Beyond that,
    shard count and shard size grow at the same rate until there is one shard per tree. The minimum leaf size exceeds
    one only for shards larger than ``max_leaves``, which bounds the model size regardless of the training set size.

    ``max_examples`` is for quick experiments: if nonzero, each side trains on a seeded sample of at most that size.
    """

    trees: int = 200
    max_depth: int = 30
    seed: int = 0
    features: tuple[str, ...] = FEATURES
    max_bins: int = 256
    shard_examples: int = 4096
    max_leaves: int = 1 << 15
    max_examples: int = 0

    def shards(self, examples: int) -> int:
        uncapped_shards = examples / self.shard_examples
        return math.ceil(
            min(
                uncapped_shards,
                math.sqrt(uncapped_shards * _INITIAL_SHARDS),
                self.trees,
            )
        )


class Examples:
    """Labelled frames transformed by ``features``, split by ``split_by`` and deduplicated into weighted rows.

    Game states repeat often, so deduplication saves more scoring work as the dataset grows. It is lossless, since
    ``weight`` holds the number of occurrences. ``extra_columns`` are additional grouping columns kept for reporting.
    If ``split_by`` is empty, the input must already have a ``split`` column.
    """

    def __init__(
        self,
        labelled_df: DataFrame,
        *extra_columns: str,
        features: FrameFeatures | None = None,
        split_by: Sequence[str] = BY_MATCH,
    ):
        self.features = features or FrameFeatures()
        features_df = self.features.transform(labelled_df)
        split_df = with_split(features_df, key=split_by) if split_by else features_df
        weighted_df = split_df.groupBy(
            "side", "split", *extra_columns, *FEATURES, "action"
        ).agg(F.count("*").alias("weight"))
        self._hold(materialize(weighted_df))

    def _hold(self, df: DataFrame) -> None:
        self.rows = df
        totals = df.groupBy("side", "split").sum("weight").collect()
        self._counts = {(side, split): count for side, split, count in totals}

    def where(self, condition: Column) -> "Examples":
        subset = copy(self)
        subset._hold(self.rows.where(condition))
        return subset

    def count(self, side: str, split: str) -> int:
        return self._counts.get((side, split), 0)

    def sides(self, *splits: str) -> list[str]:
        """Return the sides that have examples in all of ``splits``."""
        return [
            side
            for side in rules.SIDES
            if all(self.count(side, split) for split in splits)
        ]

    def of(self, split: str) -> DataFrame:
        return self.rows.where(F.col("split") == split)

    def sample(self, side: str, size: int, seed: int) -> DataFrame:
        """Return the side's ``size`` training examples with the lowest seeded hash, which is added as ``draw``.

        Weighted rows are expanded first, so each duplicate gets its own hash.
        """
        columns = [*FEATURES, "action"]
        weight = F.col("weight")
        batch_start = F.col("first")
        weighted_df = self.of(TRAIN).where(F.col("side") == side).drop("side", "split")
        if set(weighted_df.columns) != {*columns, "weight"}:
            weighted_df = weighted_df.groupBy(*columns).agg(
                F.sum("weight").alias("weight")
            )
        batches_df = weighted_df.withColumn(
            "first", F.explode(F.sequence(F.lit(1), weight, F.lit(_REPEAT_BATCH_SIZE)))
        )
        # Only shuffle the skewed examples, whose weight is too large to explode in a single task.
        exploded_df = (
            batches_df.where(weight <= _REPEAT_BATCH_SIZE)
            .union(batches_df.where(weight > _REPEAT_BATCH_SIZE).hint("rebalance"))
            .withColumn(
                "repeat",
                F.explode(
                    F.sequence(
                        batch_start,
                        F.least(weight, batch_start + (_REPEAT_BATCH_SIZE - 1)),
                    )
                ),
            )
            .select(F.xxhash64(F.lit(seed), *columns, "repeat").alias("draw"), *columns)
        )
        return (
            exploded_df.orderBy(*exploded_df.columns).limit(size)
            if size < self.count(side, TRAIN)
            else exploded_df
        )

    def used(self, side: str, settings: ForestSettings) -> int:
        """Return the side's number of training examples, capped at ``settings.max_examples`` if that is nonzero."""
        return min(self.count(side, TRAIN), settings.max_examples or math.inf)

    def dealt(self, side: str, settings: ForestSettings) -> DataFrame:
        """Return the side's training sample, one row per occurrence, with a hash-assigned ``shard`` column."""
        size = self.used(side, settings)
        return self.sample(side, size, settings.seed).withColumn(
            "shard", F.pmod("draw", F.lit(settings.shards(size)))
        )

    def shards(
        self, side: str, settings: ForestSettings
    ) -> list[tuple[DataFrame, int]]:
        """Materialize the side's training examples as disjoint shards, and return each shard with its row count."""
        sharded_df = materialize(
            self.dealt(side, settings).hint("rebalance", "shard"),
            partition_by=["shard"],
        )
        shard_sizes = sorted(sharded_df.groupBy("shard").count().collect())
        return [
            (sharded_df.where(F.col("shard") == shard_id), count)
            for shard_id, count in shard_sizes
        ]


class _SubForestSpec(NamedTuple):
    """An unfitted sub-forest and its training shard of ``size`` examples."""

    forest: RandomForestClassifier
    shard: DataFrame
    size: int

    def fit(self) -> RandomForestClassificationModel:
        # Every task builds a histogram for every open node, so scale partitions sublinearly with the row count.
        num_partitions = math.ceil(math.sqrt(self.size / _MAX_SINGLE_TASK_ROWS))
        # Fix the label indexes, partitioning and row order so that training is deterministic for a given seed.
        label_metadata = {"ml_attr": {"type": "nominal", "vals": list(rules.COMMANDS)}}
        label = (
            command_index(F.col("action"))
            .cast("double")
            .alias("label", metadata=label_metadata)
        )
        sorted_df = self.shard.repartition(num_partitions, "draw").sortWithinPartitions(
            "draw", *FEATURES, "action"
        )
        return self.forest.fit(sorted_df.select("features", label))


def _split_evenly(total: int, num_parts: int) -> list[int]:
    return [len(range(offset, total, num_parts)) for offset in range(num_parts)]


def _build_assembler(settings: ForestSettings) -> VectorAssembler:
    return VectorAssembler(inputCols=list(settings.features), outputCol="features")


def _should_bootstrap(shards: int, trees: int) -> bool:
    """Return whether each tree should train on a bootstrap sample instead of its entire shard.

    Multiple shards already make the trees diverse, so bootstrapping is skipped if it would leave examples unused.
    """
    return shards == 1 or trees >= _MIN_TREES_FOR_BOOTSTRAP


def _sharding_key(
    examples: Examples, settings: ForestSettings, side: str
) -> tuple[Examples, ForestSettings, str]:
    """Return a key that groups forests differing only in depth and features, since they can share shards."""
    return examples, replace(settings, max_depth=0, features=()), side


def _fit_packed(
    examples: Examples,
    settings: ForestSettings,
    side: str,
    variants: Sequence[ForestSettings],
) -> list[PackedForest]:
    num_shards = settings.shards(examples.used(side, settings))
    bounds = pairwise(accumulate(_split_evenly(settings.trees, num_shards), initial=0))
    assignments = [
        ShardAssignment(range(start, end), _should_bootstrap(num_shards, end - start))
        for start, end in bounds
    ]
    return PackedForest.fit(
        examples.dealt(side, settings), assignments, [*map(asdict, variants)]
    )


def _plan(
    examples: Examples, settings: ForestSettings, side: str
) -> list[_SubForestSpec]:
    shards = examples.shards(side, settings)
    specs = []
    for (shard, size), shard_trees in zip(
        shards, _split_evenly(settings.trees, len(shards))
    ):
        for subforest_trees in _split_evenly(
            shard_trees, math.ceil(shard_trees / _TREES_PER_SUBFOREST)
        ):
            classifier = RandomForestClassifier(
                numTrees=subforest_trees,
                maxDepth=settings.max_depth,
                seed=settings.seed + len(specs),
                maxBins=settings.max_bins,
                minInstancesPerNode=math.ceil(size / settings.max_leaves),
                bootstrap=_should_bootstrap(len(shards), shard_trees),
                featureSubsetStrategy="sqrt" if settings.trees > 1 else "all",
                cacheNodeIds=True,
            )
            specs.append(
                _SubForestSpec(
                    classifier, _build_assembler(settings).transform(shard), size
                )
            )
    return specs


def fit_all(
    trials: Sequence[tuple[Examples, ForestSettings]], *splits: str
) -> list[Forests]:
    """For each trial, fit a forest for every side that has training examples and examples in all ``splits``.

    Sub-forests from all trials are fitted concurrently on the cluster.
    """
    spark = trials[0][0].rows.sparkSession
    job_keys = [
        (trial_index, side)
        for trial_index, (examples, _) in enumerate(trials)
        for side in examples.sides(TRAIN, *splits)
    ]
    jobs = {
        (trial_index, side): (*trials[trial_index], side)
        for trial_index, side in job_keys
    }
    packed_jobs = [
        job
        for job, (examples, settings, side) in jobs.items()
        if examples.used(side, settings) > MOST_FOR_MLLIB
    ]
    mllib_jobs = [job for job in jobs if job not in packed_jobs]

    job_groups = {}
    for job in packed_jobs:
        job_groups.setdefault(_sharding_key(*jobs[job]), []).append(job)
    packed_forests = run_concurrently(
        spark,
        lambda key: _fit_packed(*key, [jobs[job][1] for job in job_groups[key]]),
        job_groups,
    )
    forests_by_job = dict(zip(chain(*job_groups.values()), chain(*packed_forests)))
    plans = run_concurrently(spark, lambda job: _plan(*jobs[job]), mllib_jobs)
    subforests = iter(
        run_concurrently(
            spark,
            _SubForestSpec.fit,
            [spec for plan in plans for spec in plan],
            small_job_concurrency(spark),
        )
    )
    forests_by_job |= {
        job: VotingForest([next(subforests) for _ in plan])
        for job, plan in zip(mllib_jobs, plans)
    }

    pipelines = [{} for _ in trials]
    for trial_index, side in job_keys:
        (examples, settings), forest = (
            trials[trial_index],
            forests_by_job[trial_index, side],
        )
        pipelines[trial_index][side] = PipelineModel(
            [examples.features.for_side(side), _build_assembler(settings), forest]
        )
    return pipelines


def fit(examples: Examples, settings: ForestSettings = ForestSettings()) -> Forests:
    """Fit a forest for each side that has training examples."""
    return fit_all([(examples, settings)])[0]
