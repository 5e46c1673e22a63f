"""Random forests for large training sets, stored as a table with one row of arrays per tree.

MLlib coordinates every level of every tree from the driver, holds each node there as several objects, and makes every
task deserialize them all. Here, a single shuffle sends each shard to a task, which trains and writes its trees. For
inference, executors compile the trees once. Only this compact form, about 8 bytes per node, is collected to the driver
and broadcast.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.functions import vector_to_array
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallylab.functions.commands import command_from_index, command_index
from rallylab.learning import trees
from rallylab.learning.voting import VOTE_TOLERANCE, STAGE_FRACTION, Forest
from rallylab.workspace import materialize

_TREE_SCHEMA = (
    "tree int, examples bigint, feature array<tinyint>, threshold array<double>, shares array<float>, "
    "importance array<double>"
)
_ROUTES_SCHEMA = "tree int, thresholds array<array<double>>, steps array<bigint>, shares array<float>"
# Traversal has a fixed overhead per tree, so batches are buffered until they reach this many states or rows.
_STATES_AT_ONCE, _ROWS_AT_ONCE = 1 << 14, 1 << 18
_PREDICTION_SCHEMA = "label int, walked int"


class ShardAssignment(NamedTuple):
    """The tree IDs (``numbers``) assigned to a shard, and whether each tree trains on a ``bootstrap`` sample of it."""

    numbers: range
    bootstrap: bool


def _compile_forest(
    forest: Sequence[Sequence[np.ndarray]], width: int
) -> tuple[list, list]:
    """Return the forest's thresholds and routes as plain arrays that a worker can unpickle without this package."""
    thresholds = trees.collect_thresholds(forest, width)
    return thresholds, [tuple(trees.Route.of(tree, thresholds)) for tree in forest]


def _compile_trees(
    width: int, stored: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compile each stored tree independently, as a single-tree forest."""
    for batch in stored:
        for tree_id, *tree in zip(*batch.columns):
            tree_thresholds, ((steps, shares),) = _compile_forest(
                [[array.values.to_numpy() for array in tree]], width
            )
            thresholds = pa.array([tree_thresholds], pa.list_(pa.list_(pa.float64())))
            route = {
                "tree": [tree_id],
                "thresholds": thresholds,
                "steps": [steps],
                "shares": [shares.ravel()],
            }
            yield pa.record_batch(route)


def _merge_compiled_trees(routes: pa.Table) -> tuple[list, list]:
    """Merge the output of :func:`_compile_trees` into one forest, equivalent to compiling all the trees together."""
    tree_thresholds = [
        [values.values.to_numpy() for values in tree.values]
        for tree in routes["thresholds"]
    ]
    thresholds = [np.unique(np.concatenate(values)) for values in zip(*tree_thresholds)]
    forest = []
    for index in routes["tree"].to_numpy().argsort():
        steps, shares = (
            routes[name][index].values.to_numpy() for name in ("steps", "shares")
        )
        forest.append(
            tuple(
                trees.Route(steps, shares.reshape(-1, trees.NUM_LABELS)).among(
                    tree_thresholds[index], thresholds
                )
            )
        )
    return thresholds, forest


def _vote_with_early_exit(
    compiled_forest: tuple[list, list], values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per row of ``values``, the predicted label and the number of trees evaluated before the vote was final.

    Rows that fall on the same side of every threshold are deduplicated before tree traversal.
    """
    thresholds, forest = compiled_forest
    ranks, inverse_indices = trees.unique_rows(
        trees.compute_threshold_ranks(values, thresholds)
    )
    votes = np.zeros((len(ranks), trees.NUM_LABELS))
    trees_evaluated = np.zeros(len(ranks), np.int32)
    rank_offsets = trees.encode_rank_offsets(ranks)
    undecided = np.arange(len(ranks))
    stage_size = math.ceil(STAGE_FRACTION * len(forest))
    for start in range(0, len(forest), stage_size):
        end = min(start + stage_size, len(forest))
        running_votes = votes[undecided]
        for route in forest[start:end] if len(undecided) else ():
            running_votes += trees.Route(*route).ballots(rank_offsets, undecided)
        votes[undecided], trees_evaluated[undecided] = running_votes, end
        if 2 * end > len(forest):
            running_votes.sort(1)
            undecided = undecided[
                running_votes[:, -1] - running_votes[:, -2]
                <= len(forest) - end + VOTE_TOLERANCE
            ]
    return votes.argmax(1)[inverse_indices], trees_evaluated[inverse_indices]


class _Batch(NamedTuple):
    """A batch of feature vectors with consecutive duplicates removed.

    ``wanted`` is the mask of non-null rows, ``states`` holds the deduplicated vectors, and ``places`` maps each
    non-null row to its index in ``states``.
    """

    wanted: np.ndarray
    states: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, features: pa.Array, width: int) -> "_Batch":
        values = features.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
        if np.isnan(values).any():
            raise ValueError("Features must not be null or NaN.")
        is_run_start = np.ones(len(values), bool)
        is_run_start[1:] = (values[1:] != values[:-1]).any(1)
        return cls(
            features.is_valid().to_numpy(zero_copy_only=False),
            values[is_run_start],
            is_run_start.cumsum() - 1,
        )


def _group_batches(batches: Iterable[_Batch]) -> Iterator[list[_Batch]]:
    buffer, num_states, num_rows = [], 0, 0
    for batch in batches:
        buffer.append(batch)
        num_states = num_states + len(batch.states)
        num_rows = num_rows + len(batch.wanted)
        if not 0 < num_states < _STATES_AT_ONCE or num_rows >= _ROWS_AT_ONCE:
            yield buffer
            buffer, num_states, num_rows = [], 0, 0
    if buffer:
        yield buffer


def _predict_batches(
    compiled_forest: tuple[list, list], features: Iterable[pa.Array]
) -> Iterator[pa.Array]:
    """Yield the result of :func:`_vote_with_early_exit` for each batch of ``features``. Null rows are not scored."""
    for group in _group_batches(
        _Batch.of(batch, len(compiled_forest[0])) for batch in features
    ):
        predictions = np.stack(
            _vote_with_early_exit(
                compiled_forest, np.concatenate([batch.states for batch in group])
            )
        )
        for valid_mask, states, state_indices in group:
            output = np.zeros((2, len(valid_mask)), np.int32)
            output[:, valid_mask], predictions = (
                predictions[:, state_indices],
                predictions[:, len(states) :],
            )
            yield pa.StructArray.from_arrays(list(output), ["label", "walked"])


class PackedForest(Forest):
    """A forest stored in ``table`` with one row per tree. ``settings`` holds its training hyperparameters."""

    def __init__(self, table: DataFrame, settings: dict):
        super().__init__()
        self.table, self.settings = table, settings

    @classmethod
    def fit(
        cls,
        sharded_df: DataFrame,
        assignments: Sequence[ShardAssignment],
        variants: Sequence[dict],
    ) -> list["PackedForest"]:
        """Train the trees assigned to each ``shard`` of ``sharded_df``, using ``draw`` as the sort key for its rows.

        Return one forest for each settings dict in ``variants``. All variants share a single shuffle.
        """

        def fit_shard(shard: pa.Table) -> pa.Table:
            return pa.concat_tables(
                [fit_variant(shard, *variant) for variant in enumerate(variants)]
            )

        def fit_variant(
            shard: pa.Table, variant_index: int, settings: dict
        ) -> pa.Table:
            tree_ids, bootstrap = assignments[shard["shard"][0].as_py()]
            shard = shard.select(["draw", *settings["features"], "label"])
            # Only bootstrap sampling depends on row order, so the sort is skipped otherwise.
            shard = (
                shard.sort_by([(name, "ascending") for name in shard.column_names])
                if bootstrap
                else shard
            )
            columns = [
                shard[name].to_numpy().astype(np.float64)
                for name in settings["features"]
            ]
            if any(np.isnan(values).any() for values in columns):
                raise ValueError("Features must not be null or NaN.")
            thresholds = [
                trees.compute_bin_thresholds(values, settings["max_bins"])
                for values in columns
            ]
            bins = np.stack([*map(np.searchsorted, thresholds, columns)], 1).astype(
                np.min_scalar_type(settings["max_bins"])
            )
            labels = shard["label"].to_numpy().astype(np.intp)
            num_rows = len(shard)
            tree_params = (
                settings["max_depth"],
                math.ceil(num_rows / settings["max_leaves"]),
                settings["trees"] == 1,
            )
            tree_tables = []
            for tree_id in tree_ids:
                rng = np.random.default_rng([settings["seed"] % (1 << 64), tree_id])
                sample_indices = (
                    rng.integers(num_rows, size=num_rows) if bootstrap else slice(None)
                )
                arrays = trees.grow_tree(
                    bins[sample_indices],
                    labels[sample_indices],
                    thresholds,
                    rng,
                    *tree_params,
                )
                row = {
                    "variant": np.int32(variant_index),
                    "tree": np.int32(tree_id),
                    "examples": num_rows,
                    **arrays,
                }
                tree_tables.append(
                    pa.table({name: [value] for name, value in row.items()})
                )
            return pa.concat_tables(tree_tables)

        feature_names = dict.fromkeys(
            name for settings in variants for name in settings["features"]
        )
        train_df = sharded_df.select(
            "shard",
            "draw",
            *feature_names,
            command_index(F.col("action")).alias("label"),
        )
        shards = train_df.repartition(len(assignments), "shard").groupBy("shard")
        trees_df = materialize(
            shards.applyInArrow(fit_shard, f"variant int, {_TREE_SCHEMA}")
        )
        tables = [
            trees_df.where(F.col("variant") == variant_index).drop("variant")
            for variant_index in range(len(variants))
        ]
        return [*map(cls, tables, variants)]

    @cached_property
    def shared_trees(self) -> Broadcast:
        trees_df = self.table.select("tree", "feature", "threshold", "shares")
        routes = trees_df.mapInArrow(
            partial(_compile_trees, len(self.settings["features"])), _ROUTES_SCHEMA
        ).toArrow()
        if len(routes) != self.settings["trees"]:
            raise ValueError(
                f"The forest has {len(routes)} of its {self.settings['trees']} trees."
            )
        return self.table.sparkSession.sparkContext.broadcast(
            _merge_compiled_trees(routes)
        )

    def importances(self) -> list[float]:
        totals = np.sum(
            [
                importance
                for _, importance in sorted(
                    self.table.select("tree", "importance").collect()
                )
            ],
            0,
        )
        return (totals / (totals.sum() or 1)).tolist()

    def vote(self, df: DataFrame, condition: Column) -> DataFrame:
        """Score each batch independently, so that forests applied in the same pass can share a Python worker."""
        broadcast_forest = self.shared_trees

        @F.arrow_udf(_PREDICTION_SCHEMA)
        def predict_udf(features: pa.Array) -> pa.Array:
            return next(_predict_batches(broadcast_forest.value, [features]))

        return self._apply(predict_udf, df, condition)

    def vote_on_frames(self, df: DataFrame, condition: Column) -> DataFrame:
        broadcast_forest = self.shared_trees

        @F.arrow_udf(_PREDICTION_SCHEMA)
        def predict_udf(features: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return _predict_batches(broadcast_forest.value, features)

        return self._apply(predict_udf, df, condition)

    def _apply(
        self, predict_udf: Callable[[Column], Column], df: DataFrame, condition: Column
    ) -> DataFrame:
        """Apply ``predict_udf`` to the rows that match ``condition``.

        ML vectors are slow to build, so the feature columns are read directly if ``df`` has them.
        """
        feature_names = self.settings["features"]
        feature_array = F.array(*[F.col(name).cast("double") for name in feature_names])
        features = (
            feature_array
            if set(feature_names) <= set(df.columns)
            else vector_to_array(F.col("features"))
        )
        trees_evaluated = F.col("_outcome.walked")
        output_columns = {
            "trees_walked": trees_evaluated,
            "command": F.when(
                trees_evaluated > 0, command_from_index(F.col("_outcome.label"))
            ),
        }
        scored_df = df.withColumn("_outcome", predict_udf(F.when(condition, features)))
        return scored_df.withColumns(output_columns).drop("_outcome")

    def write(self) -> DefaultParamsWriter:
        return _PackedForestWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _PackedForestReader(cls)


class _PackedForestWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        self.saveMetadata(
            self.instance, path, self.sparkSession, {"settings": self.instance.settings}
        )
        self.instance.table.write.parquet(f"{path}/trees")


class _PackedForestReader(DefaultParamsReader):
    def load(self, path: str) -> PackedForest:
        spark = self.sparkSession
        table = spark.read.schema(_TREE_SCHEMA).parquet(f"{path}/trees")
        forest = PackedForest(table, self.loadMetadata(path, spark)["settings"])
        # Read the trees eagerly so that a corrupt model fails at load time, not in the middle of a job.
        _ = forest.shared_trees
        return forest
