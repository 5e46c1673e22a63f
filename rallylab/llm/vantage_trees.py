"""Approximate nearest neighbour search by cosine similarity, with a vantage-point tree per shard (Yianilos, SODA 1993).

Each node splits its vectors in half by their distance to a vantage point on the unit sphere. By the triangle
inequality, a query's distance to a subtree's shell (its range of distances to the vantage point) is a lower bound on
its distance to any vector in that subtree. A subtree is pruned if this bound, multiplied by ``relaxation``, exceeds
the distance to the current k-th neighbour. A relaxation of 1 gives exact results.

The acceptable relaxation depends on the dimensionality of the data, so each tree measures its recall against an exact
search for a sample of its own vectors and keeps the highest factor that meets the target recall.

The top levels of another such tree partition the data into *regions*, which are stored as shards. A query searches
its own region first and is then routed only to the regions that the same relaxed bound cannot prune.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rallylab.llm import shards
from rallylab.llm.saved import Arrays, load_model, save_model
from rallylab.llm.shards import (
    VALUES_PER_BLOCK,
    VALUES_PER_SHARD,
    SHARDS_PER_TASK,
    Best,
    ShardedIndex,
    to_matrix,
)
from rallylab.llm.texts import lengths_to_offsets, concat_ranges
from rallylab.sources.tables import VersionedFolder
from rallylab.workspace import materialize

LEAF_SIZE = 64
TARGET_RECALL = 0.96
SAMPLE_VALUES = 1 << 20

_TOP_TREE_KIND = "vantage-point"
_MOST_SAMPLED, _SAMPLE_PER_REGION = 1 << 14, 16
_ROUTING_BATCH_SIZE = 1024
_VANTAGE_TRIALS = 8
_RELAXATION_FACTORS = (1.5, 2, 3, 4, 5, 6, 8, 12)
_PROBES, _PROBE_NEIGHBOURS = 128, 10
# These tolerances exceed the floating-point error in cosines and distances, so rounding never hides a tie.
_COSINE_MARGIN = 1e-12
_DISTANCE_MARGIN = 1e-6


def _rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors and their norms, scaled by powers of two to avoid overflow without changing cosines."""
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.sqrt((vectors * vectors).sum(axis=1))


def _cosine_to_distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def build_tree(
    ids: np.ndarray, vectors: np.ndarray, leaf_size: int = LEAF_SIZE
) -> Arrays:
    """Build a balanced tree in heap order: node ``n`` has inner child ``2n`` and outer child ``2n + 1``.

    Nodes are split by rank, so duplicate vectors cannot unbalance the tree.
    """
    vectors, norms = _rescale_vectors(vectors)
    num_leaves = 1 << max(math.ceil(math.log2(len(ids) / max(leaf_size, 2))), 0)
    vantage_points = np.zeros((num_leaves, vectors.shape[1]))
    shells = np.zeros((2 * num_leaves, 2))
    rows_by_node = {1: np.arange(len(ids))}
    rng = np.random.default_rng(0)
    for node in range(1, num_leaves):
        rows = rows_by_node.pop(node)
        unit_vectors = vectors[rows] / norms[rows, None]
        candidates = unit_vectors[rng.integers(len(rows), size=_VANTAGE_TRIALS)]
        vantage_points[node] = candidates[
            _cosine_to_distance(unit_vectors @ candidates.T).var(axis=0).argmax()
        ]
        distances = _cosine_to_distance(unit_vectors @ vantage_points[node])
        for child, half in enumerate(
            np.array_split(np.argsort(distances, kind="stable"), 2), 2 * node
        ):
            rows_by_node[child], shells[child] = rows[half], distances[half[[0, -1]]]
    order = np.concatenate(list(rows_by_node.values()))
    return {
        "ids": ids[order],
        "vectors": vectors[order],
        "norms": norms[order],
        "vantage": vantage_points,
        "shells": shells,
        "leaf_starts": np.cumsum([0, *map(len, rows_by_node.values())]),
    }


class TreeSearch(Best):
    """Top-k search of one tree for a block of queries. ``compared`` counts the query-vector comparisons.

    Each query first scans its own leaf to get a tight search radius, then all queries traverse the tree together.
    """

    def __init__(
        self,
        tree: Arrays,
        ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        relaxation: float | None,
    ):
        super().__init__(len(ids), k, -np.inf)
        self.compared = 0
        self._tree = tree
        self._query_ids = ids
        self._relaxation = relaxation or tree["relaxation"]
        self._queries, self._norms = _rescale_vectors(queries)
        self._units = self._queries / self._norms[:, None]
        self._first_leaf = len(tree["vantage"])
        self._home = self._descend()
        for leaf in np.unique(self._home):
            self._scan(leaf, np.flatnonzero(self._home == leaf))
        self._visit(1, np.arange(len(ids)), np.zeros(len(ids)))

    def _descend(self) -> np.ndarray:
        nodes = np.ones(len(self._units), int)
        while nodes[0] < self._first_leaf:
            distances = _cosine_to_distance(
                (self._units * self._tree["vantage"][nodes]).sum(axis=1)
            )
            nodes = 2 * nodes + (distances > self._tree["shells"][2 * nodes, 1])
        return nodes

    def _visit(self, node: int, active: np.ndarray, bounds: np.ndarray) -> None:
        in_radius = (
            bounds - _DISTANCE_MARGIN
        ) * self._relaxation <= _cosine_to_distance(self.scores[active, -1])
        active = active[in_radius]
        bounds = bounds[in_radius]
        if node >= self._first_leaf:
            self._scan(node, active[self._home[active] != node])
        elif len(active):
            distances = _cosine_to_distance(
                self._units[active] @ self._tree["vantage"][node]
            )
            for child in (2 * node, 2 * node + 1):
                inner_radius, outer_radius = self._tree["shells"][child]
                self._visit(
                    child,
                    active,
                    np.maximum(
                        bounds,
                        np.maximum(inner_radius - distances, distances - outer_radius),
                    ),
                )

    def _scan(self, leaf: int, active: np.ndarray) -> None:
        """Select candidates with a matrix product, then rescore them row by row so equal vectors get equal scores."""
        rows = slice(*self._tree["leaf_starts"][leaf - self._first_leaf :][:2])
        ids, vectors, norms = (
            self._tree[name][rows] for name in ("ids", "vectors", "norms")
        )
        not_self = self._query_ids[active, None] != ids
        approx_scores = np.where(
            not_self, self._units[active] @ vectors.T / norms, -np.inf
        )
        self.compared += approx_scores.size
        query_rows, candidate_rows = np.nonzero(
            not_self & (approx_scores >= self.scores[active, -1:] - _COSINE_MARGIN)
        )
        query_rows = active[query_rows]
        dot_products = (self._queries[query_rows] * vectors[candidate_rows]).sum(axis=1)
        self.offer(
            query_rows,
            ids[candidate_rows],
            dot_products / (self._norms[query_rows] * norms[candidate_rows]),
        )


def tuned_tree(
    ids: np.ndarray, vectors: np.ndarray, leaf_size: int, target_recall: float
) -> Arrays:
    """Build a tree and set the highest ``relaxation`` that meets ``target_recall`` on a sample of probe queries."""
    tree = build_tree(ids, vectors, leaf_size)
    best_relaxation = 1.0
    probes = np.random.default_rng(0).permutation(len(ids))[:_PROBES]
    search = partial(TreeSearch, tree, ids[probes], vectors[probes], _PROBE_NEIGHBOURS)
    exact_kth_scores = search(1).scores[:, -1:]
    for relaxation in _RELAXATION_FACTORS:
        if np.mean(search(relaxation).scores >= exact_kth_scores) < target_recall:
            break
        best_relaxation = relaxation
    return tree | {"relaxation": np.array(best_relaxation)}


def _region_lower_bounds(top_tree: Arrays, vectors: np.ndarray) -> np.ndarray:
    """Return a lower bound on the distance from each vector to each region. The bound is 0 for its own region."""
    vectors, norms = _rescale_vectors(vectors)
    margins = (
        _cosine_to_distance(vectors / norms[:, None] @ top_tree["vantage"].T)
        - top_tree["borders"]
    )
    bounds = np.zeros((len(vectors), 1))
    while (num_nodes := bounds.shape[1]) < len(top_tree["borders"]):
        level_margins = margins[:, num_nodes : 2 * num_nodes]
        bounds = np.stack(
            [np.maximum(bounds, level_margins), np.maximum(bounds, -level_margins)],
            axis=2,
        ).reshape(len(vectors), -1)
    return bounds


def _build_top_tree(
    sample: np.ndarray, num_regions: int, target_recall: float
) -> Arrays:
    """Build the routing tree above the shards, with ``relaxation`` tuned to use a quarter of the allowed recall loss."""
    tree = build_tree(
        np.arange(len(sample)),
        sample,
        max(math.ceil(len(sample) / num_regions), _SAMPLE_PER_REGION),
    )
    top_tree = {
        "vantage": tree["vantage"],
        "borders": (tree["shells"][::2, 1] + tree["shells"][1::2, 0]) / 2,
    }

    unit_vectors = tree["vectors"] / tree["norms"][:, None]
    probes = unit_vectors[:: math.ceil(len(unit_vectors) / (2 * _PROBES))]
    distances = _cosine_to_distance(probes @ unit_vectors.T)
    neighbours = np.argsort(distances, axis=1)[:, : _PROBE_NEIGHBOURS + 1]
    neighbour_regions = (
        _region_lower_bounds(top_tree, unit_vectors[neighbours.ravel()])
        .argmin(axis=1)
        .reshape(neighbours.shape)
    )
    bounds = np.take_along_axis(
        _region_lower_bounds(top_tree, probes), neighbour_regions, axis=1
    )
    bound_ratios = bounds / (
        np.take_along_axis(distances, neighbours, axis=1) + _DISTANCE_MARGIN
    )
    ratio_cutoff = np.quantile(bound_ratios, 1 - (1 - target_recall) / 4)
    return top_tree | {
        "relaxation": 1 / np.clip(ratio_cutoff, 1 / _RELAXATION_FACTORS[-1], 1)
    }


def _select_regions(
    top_tree: Arrays,
    predicate: Callable[[np.ndarray, np.ndarray], np.ndarray],
    score: Column,
) -> Column:
    """Return the regions that ``predicate`` selects from each row's lower bounds and ``score``.

    The result is null if the vector's dimension does not match that of ``top_tree``.
    """

    def route_batch(vectors: pa.Array, scores: pa.Array) -> pa.Array:
        is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
        counts = np.zeros(len(vectors), int)
        region_chunks = [np.zeros(0, int)]
        for rows in filter(
            len,
            np.array_split(
                np.flatnonzero(is_valid), 1 + len(vectors) // _ROUTING_BATCH_SIZE
            ),
        ):
            region_mask = predicate(
                _region_lower_bounds(top_tree, to_matrix(vectors.take(rows))),
                scores.to_numpy()[rows],
            )
            counts[rows] = region_mask.sum(axis=1)
            region_chunks.append(region_mask.nonzero()[1])
        regions = np.concatenate(region_chunks).astype(np.int32)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(counts), regions, mask=pa.array(~is_valid)
        )

    vector = F.when(F.size("vector") == top_tree["vantage"].shape[1], F.col("vector"))
    return F.arrow_udf(route_batch, "array<int>")(vector, score)


def _assign_regions(vectors: DataFrame, top_tree: Arrays) -> DataFrame:
    """Add a ``region`` column and materialize. Vectors with a mismatched dimension share one extra, final region."""
    own_region = _select_regions(
        top_tree,
        lambda bounds, _: np.arange(bounds.shape[1]) == bounds.argmin(axis=1)[:, None],
        F.lit(0.0),
    )
    return materialize(
        vectors.withColumn(
            "region", F.coalesce(F.get(own_region, 0), F.lit(len(top_tree["borders"])))
        )
    )


def _look_up(values: np.ndarray, index: Column) -> Column:
    return F.get(F.lit(values.astype(np.int32)), index)


@dataclass(frozen=True)
class TreeIndex(ShardedIndex):
    """Per-shard trees under the routing tree ``top``, whose ``shards`` entry holds each region's shard count."""

    top: Arrays

    def save(self, path: str) -> None:
        """Overwrite the index at ``path`` so that later runs can search it without rebuilding it."""

        def write_version(version_path: str) -> None:
            self.shards.write.parquet(f"{version_path}/shards")
            save_model(
                self.shards.sparkSession,
                f"{version_path}/top",
                _TOP_TREE_KIND,
                self.top,
            )

        VersionedFolder(self.shards.sparkSession, path).commit(write_version)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TreeIndex":
        version_path = VersionedFolder(spark, path).latest_path()
        top_tree = load_model(spark, f"{version_path}/top", _TOP_TREE_KIND)
        return cls(
            spark.read.parquet(f"{version_path}/shards"),
            int(top_tree["shards"].sum()),
            top_tree,
        )

    def search_regions(
        self,
        routed_queries: DataFrame,
        k: int,
        relaxation: float | None,
        block_values: int,
    ) -> DataFrame:
        """Return each query's candidate neighbours from the shards of its ``region``."""

        def search_trees(
            trees: list[Arrays], ids: np.ndarray, vectors: np.ndarray
        ) -> Best:
            return reduce(
                Best.merge,
                (TreeSearch(tree, ids, vectors, k, relaxation) for tree in trees),
            )

        shard_counts = self.top["shards"]
        region = F.col("region")
        task_offsets = lengths_to_offsets(-(-shard_counts // SHARDS_PER_TASK))
        task_by_shard = (
            np.repeat(task_offsets[:-1], shard_counts)
            + concat_ranges(np.zeros_like(shard_counts), shard_counts)
            // SHARDS_PER_TASK
        )
        tasks = F.sequence(
            _look_up(task_offsets, region), _look_up(task_offsets, region + 1) - 1
        )
        query_tasks_df = routed_queries.where(
            _look_up(shard_counts, region) > 0
        ).withColumn("task", F.explode(tasks))
        shard_task = _look_up(task_by_shard, F.col("shard"))
        return self.search(
            query_tasks_df,
            shard_task,
            max(int(task_offsets[-1]), 1),
            dict,
            search_trees,
            block_values,
        )

    def further_visits(
        self,
        queries: DataFrame,
        neighbours: DataFrame,
        k: int,
        relaxation: float | None,
    ) -> DataFrame:
        """Pair each query with every other ``region`` that may hold a vector closer than its current k-th neighbour."""
        factor = relaxation or float(self.top["relaxation"])

        def is_within_radius(bounds: np.ndarray, scores: np.ndarray) -> np.ndarray:
            return (bounds - _DISTANCE_MARGIN) * factor <= _cosine_to_distance(scores)[
                :, None
            ]

        kth_scores_df = neighbours.where(F.col("rank") == k).select(
            F.col("query_id").alias("id"), "score"
        )
        candidate_regions = _select_regions(
            self.top, is_within_radius, F.coalesce("score", F.lit(-math.inf))
        )
        other_regions = F.explode(
            F.array_remove(candidate_regions, F.col("region"))
        ).alias("region")
        return queries.join(kth_scores_df, "id", "left").select(
            "id", "vector", other_regions
        )


def _select_nonzero_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    valid_df = shards.select_valid_vectors(df, id_col, vector_col, "double")
    return shards.deduplicate_by_id(
        valid_df.where(F.exists("vector", lambda x: x != 0))
    )


def _sample_vectors(vectors: DataFrame, num_values: int) -> np.ndarray:
    """Deterministically sample vectors of the most common dimension, up to about ``num_values`` elements in total."""
    dimension = vectors.agg(F.mode(F.size("vector"), True)).first()[0]
    if not dimension:
        return np.ones((1, 1))
    hash_ordered_df = vectors.where(F.size("vector") == dimension).orderBy(
        F.xxhash64("id")
    )
    return to_matrix(
        hash_ordered_df.limit(min(math.ceil(num_values / dimension), _MOST_SAMPLED))
        .toArrow()["vector"]
        .combine_chunks()
    )


def build_index(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    leaf_size: int = LEAF_SIZE,
    target_recall: float = TARGET_RECALL,
    shard_values: int = VALUES_PER_SHARD,
    sample_values: int = SAMPLE_VALUES,
) -> TreeIndex:
    """Partition the vectors into shards of up to about ``shard_values`` elements and build a tree for each.

    Regions are fitted on a sample of ``sample_values`` elements. A region that is too large for one shard, for example
    because of many duplicate vectors, is hash-partitioned by id across several.

    Rows are dropped if the id is null, or if the vector is null, empty, all zeros or has a null or non-finite element.
    Rows are deduplicated by id, keeping the smallest vector. Other columns are ignored.
    """
    deduplicated_df = materialize(_select_nonzero_vectors(vectors, id_col, vector_col))
    top_tree = _build_top_tree(
        _sample_vectors(deduplicated_df, sample_values),
        shards.compute_num_shards(deduplicated_df, shard_values),
        target_recall,
    )
    assigned_df = _assign_regions(deduplicated_df, top_tree)
    shard_counts = np.zeros(len(top_tree["borders"]) + 1, int)
    region = F.col("region")
    for region_id, num_values in (
        assigned_df.groupBy(region).agg(F.sum(F.size("vector"))).collect()
    ):
        shard_counts[region_id] = math.ceil(num_values / shard_values)

    shard = _look_up(lengths_to_offsets(shard_counts), region) + F.pmod(
        F.xxhash64("id"), _look_up(shard_counts, region)
    )
    build_shard_tree = partial(
        tuned_tree, leaf_size=leaf_size, target_recall=target_recall
    )
    num_shards = int(shard_counts.sum())
    trees_df = shards.build_shards(
        assigned_df.withColumn("shard", shard), num_shards, build_shard_tree
    )
    return TreeIndex(trees_df, num_shards, top_tree | {"shards": shard_counts})


def nearest(
    index: TreeIndex,
    queries: DataFrame,
    k: int,
    relaxation: float | None = None,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_values: int = VALUES_PER_BLOCK,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and cosine ``score`` for each query's approximate top ``k`` neighbours.

    Queries are filtered and deduplicated as in :func:`build_index`. Each is compared only with vectors that have the
    same dimension and a different id; if there are fewer than ``k``, all are returned. Ties are broken by the smaller
    id. The result is empty if the index or the queries are empty. ``relaxation`` overrides the index's tuned values;
    1 gives exact results.
    """
    if k < 1 or (relaxation is not None and relaxation < 1):
        raise ValueError("k and relaxation must be at least 1.")
    assigned_df = _assign_regions(
        _select_nonzero_vectors(queries, id_col, vector_col), index.top
    )
    search = partial(
        index.search_regions, k=k, relaxation=relaxation, block_values=block_values
    )
    own_region_df = materialize(shards.top_k_per_query(search(assigned_df), k))
    other_regions_df = search(
        index.further_visits(assigned_df, own_region_df, k, relaxation)
    )
    return shards.top_k_per_query(own_region_df.drop("rank").union(other_regions_df), k)
