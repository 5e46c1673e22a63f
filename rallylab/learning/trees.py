"""Task-local decision tree routines: training on a shard and batch inference.

A tree is three arrays in breadth-first order: the ``feature`` that each node tests, or -1 for a leaf; the
``threshold`` of each internal node; and the class probabilities (``shares``) of each leaf. The children of the n-th
internal node are nodes 2n - 1 and 2n, so no child pointers are stored.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from rallylab import rules

NUM_LABELS = len(rules.COMMANDS)

_LEAF = -1
_EPSILON = 1e-12
_STEPS_PER_PASS = 6
# Bit offsets of the fields in a packed step; see Route.
_RANK_SHIFT, _INNER_SHIFT, _NODE_SHIFT = 7, 34, 35


def compute_bin_thresholds(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return midpoints between adjacent distinct values, at evenly spaced quantiles only if there are too many bins."""
    distinct, counts = np.unique(values, return_counts=True)
    split_indices = np.arange(len(distinct) - 1)
    if len(distinct) > max_bins:
        ranks = np.arange(1, max_bins) * len(values) / max_bins
        split_indices = np.unique(
            np.searchsorted(counts.cumsum(), ranks).clip(max=split_indices[-1])
        )
    return (distinct[split_indices] + distinct[split_indices + 1]) / 2


def _weighted_gini_purity(counts: np.ndarray) -> np.ndarray:
    """Return ``example count * (1 - Gini impurity)`` for each column of label counts."""
    return np.square(counts).sum(0) / np.maximum(counts.sum(0), 1)


def _find_best_splits(
    bins: np.ndarray,
    labels: np.ndarray,
    node_ids: np.ndarray,
    label_counts: np.ndarray,
    candidate_features: np.ndarray,
    min_leaf_size: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's best candidate feature, the last bin of its left child, and the impurity decrease.

    Only bins that occur in a node are counted, so the cost scales with the number of examples, not of nodes.
    """
    (num_nodes, num_candidates), num_bins = (
        candidate_features.shape,
        int(bins.max()) + 1,
    )
    candidate_bins = bins.take(
        candidate_features.take(node_ids, 0).T + np.arange(0, bins.size, bins.shape[1])
    )
    keys = (
        (node_ids * num_candidates + np.arange(num_candidates)[:, None]) * num_bins
        + candidate_bins
    ) * NUM_LABELS + labels
    keys, counts = np.unique(
        keys.astype(
            np.min_scalar_type(num_nodes * num_candidates * num_bins * NUM_LABELS)
        ),
        return_counts=True,
    )
    bin_keys, label = np.divmod(keys.astype(np.int64), NUM_LABELS)
    is_new_bin = np.diff(bin_keys, prepend=-1) > 0
    candidate, last_bin = np.divmod(bin_keys[is_new_bin], num_bins)
    histogram = np.zeros((NUM_LABELS, len(candidate)), np.int64)
    split_node = candidate // num_candidates
    histogram[label, is_new_bin.cumsum() - 1] = counts

    candidate_totals = label_counts.repeat(num_candidates, 1)
    left = histogram.cumsum(1) - (candidate_totals.cumsum(1) - candidate_totals).take(
        candidate, 1
    )
    right = label_counts.take(split_node, 1) - left
    gain = (
        _weighted_gini_purity(left)
        + _weighted_gini_purity(right)
        - _weighted_gini_purity(label_counts)[split_node]
    )
    gain[np.minimum(left.sum(0), right.sum(0)) < min_leaf_size] = 0
    max_gain = np.maximum.reduceat(
        gain, np.searchsorted(split_node, np.arange(num_nodes))
    )
    max_gain_splits = np.flatnonzero(gain == max_gain[split_node])
    best = max_gain_splits[
        np.searchsorted(split_node[max_gain_splits], np.arange(num_nodes))
    ]
    return candidate_features.take(candidate[best]), last_bin[best], max_gain


def grow_tree(
    bins: np.ndarray,
    labels: np.ndarray,
    thresholds: Sequence[np.ndarray],
    rng: np.random.Generator,
    max_depth: int,
    min_leaf_size: int,
    use_all_features: bool,
) -> dict[str, np.ndarray]:
    """Grow a tree level by level on features binned at ``thresholds``, and include each feature's ``importance``.

    As in MLlib, each node samples sqrt(n) of the n features unless ``use_all_features`` is set, and sibling leaves
    that predict the same command are merged.
    """
    num_candidates = (
        len(thresholds) if use_all_features else math.ceil(math.sqrt(len(thresholds)))
    )
    levels = []
    node_ids = np.zeros(len(labels), np.intp)
    num_nodes = 1
    while num_nodes:
        label_counts = np.bincount(
            labels * num_nodes + node_ids, minlength=NUM_LABELS * num_nodes
        ).reshape(NUM_LABELS, num_nodes)
        sizes, feature, last_bin, gain = (
            label_counts.sum(0),
            *np.zeros((2, num_nodes), np.intp),
            np.zeros(num_nodes),
        )
        can_split = (
            (label_counts.max(0) < sizes)
            & (sizes >= 2 * min_leaf_size)
            & (len(levels) < max_depth)
        )
        active_rows = np.flatnonzero(can_split[node_ids])
        bins = bins.take(active_rows, 0)
        labels = labels[active_rows]
        node_ids = node_ids[active_rows]
        if can_split.any():
            candidate_features = rng.random((can_split.sum(), len(thresholds))).argsort(
                1
            )[:, :num_candidates]
            splits = _find_best_splits(
                bins,
                labels,
                (can_split.cumsum() - 1)[node_ids],
                label_counts[:, can_split],
                candidate_features,
                min_leaf_size,
            )
            feature[can_split], last_bin[can_split], gain[can_split] = splits
        is_internal = gain > _EPSILON * sizes
        levels.append((is_internal, feature, last_bin, gain, label_counts.T))
        active_rows = np.flatnonzero(is_internal[node_ids])
        bins = bins.take(active_rows, 0)
        labels = labels[active_rows]
        node_ids = node_ids[active_rows]
        goes_right = (
            bins.take(feature[node_ids] + np.arange(0, bins.size, len(thresholds)))
            > last_bin[node_ids]
        )
        node_ids = 2 * (is_internal.cumsum() - 1)[node_ids] + goes_right
        num_nodes = 2 * int(is_internal.sum())

    is_internal, feature, last_bin, gain, label_counts = map(
        np.concatenate, zip(*levels)
    )
    parents = np.flatnonzero(is_internal)
    prediction = label_counts.argmax(1)
    while (
        can_prune := is_internal[parents]
        & ~is_internal[1::2]
        & ~is_internal[2::2]
        & (prediction[1::2] == prediction[2::2])
    ).any():
        is_internal[parents[can_prune]] = False
    is_reachable = np.append(True, is_internal[parents].repeat(2))
    leaf_counts = label_counts[is_reachable & ~is_internal]
    threshold_offsets = np.cumsum([0, *map(len, thresholds)])
    feature_gains = np.bincount(
        feature[is_internal], gain[is_internal], len(thresholds)
    )
    return {
        "feature": np.where(is_internal, feature, _LEAF)[is_reachable].astype(np.int8),
        "threshold": np.concatenate(thresholds)[
            threshold_offsets[feature[is_internal]] + last_bin[is_internal]
        ],
        "shares": (leaf_counts / leaf_counts.sum(1, keepdims=True))
        .astype(np.float32)
        .ravel(),
        "importance": feature_gains / (feature_gains.sum() or 1),
    }


def unique_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows of a non-negative integer matrix and the index of each input row among them."""
    order = np.lexsort(rows.T.astype(np.min_scalar_type(rows.max(initial=0))))
    sorted_rows = rows.take(order, 0)
    inverse = np.empty_like(order)
    is_first = np.diff(sorted_rows, axis=0, prepend=-1).any(1)
    inverse[order] = is_first.cumsum() - 1
    return sorted_rows[is_first], inverse


def collect_thresholds(
    forest: Sequence[Sequence[np.ndarray]], num_features: int
) -> list[np.ndarray]:
    """Return the sorted, distinct split thresholds of each feature across all trees."""
    splits = [
        (feature[feature != _LEAF], threshold) for feature, threshold, _ in forest
    ]
    return [
        np.unique(
            np.concatenate(
                [
                    threshold[split_features == column]
                    for split_features, threshold in splits
                ]
            )
        )
        for column in range(num_features)
    ]


def compute_threshold_ranks(
    values: np.ndarray, thresholds: Sequence[np.ndarray]
) -> np.ndarray:
    """Count how many of its feature's thresholds each value exceeds. Rows with equal ranks reach the same leaves."""
    return np.stack([*map(np.searchsorted, thresholds, values.T)], 1)


class Route(NamedTuple):
    """A tree compiled for traversal, with each node bit-packed into one integer of ``steps``.

    From the low bits up, a step holds the feature, the complement of its threshold's rank and the left child. Adding
    the rank of a value above the threshold carries into the child field, which selects the right child. A leaf points
    to itself and stores its row index in ``shares`` in the rank field. That index is too small to carry or to set the
    field's top bit.
    """

    steps: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(
        cls, tree: Sequence[np.ndarray], thresholds: Sequence[np.ndarray]
    ) -> "Route":
        feature, threshold, shares = tree
        parents = np.flatnonzero(feature != _LEAF)
        leaves = np.flatnonzero(feature == _LEAF)
        split_features = feature[parents]
        rank = np.zeros(len(parents), np.int64)
        steps = np.zeros(len(feature), np.int64)
        for column, column_thresholds in enumerate(thresholds):
            rank[split_features == column] = np.searchsorted(
                column_thresholds, threshold[split_features == column], "right"
            )
        steps[parents] = (
            (np.arange(2, len(feature), 2) << _NODE_SHIFT)
            - (rank << _RANK_SHIFT)
            + split_features
        )
        # Most leaves are pure, so a tree has few distinct rows of shares. Deduplicate them by bit pattern.
        distinct_shares, share_indices = unique_rows(
            shares.view(np.int32).reshape(-1, NUM_LABELS)
        )
        steps[leaves] = (leaves << _NODE_SHIFT) + (share_indices << _RANK_SHIFT)
        return cls(steps, distinct_shares.view(np.float32))

    def among(
        self, old_thresholds: Sequence[np.ndarray], new_thresholds: Sequence[np.ndarray]
    ) -> "Route":
        """Return a copy with its ranks remapped from ``old_thresholds`` to their superset ``new_thresholds``."""
        steps = self.steps.copy()
        parents = np.flatnonzero(self.steps & (1 << _INNER_SHIFT))
        split_features = steps[parents] & ((1 << _RANK_SHIFT) - 1)
        rank = -(steps[parents] >> _RANK_SHIFT) & ((1 << _NODE_SHIFT - _RANK_SHIFT) - 1)
        new_ranks = np.concatenate(
            [
                np.searchsorted(new, old, "right")
                for new, old in zip(new_thresholds, old_thresholds)
            ]
        )
        steps[parents] += (
            rank
            - new_ranks[
                np.cumsum([-1, *map(len, old_thresholds)])[split_features] + rank
            ]
        ) << _RANK_SHIFT
        return Route(steps, self.shares)

    def ballots(self, rank_offsets: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
        """Return the leaf class probabilities for the selected rows of the :func:`encode_rank_offsets` output."""
        active, row_starts = (
            np.arange(len(row_indices)),
            row_indices * rank_offsets.shape[1],
        )
        step, leaf_steps = np.full(len(row_indices), self.steps[0]), np.empty(
            len(row_indices), np.int64
        )
        while len(active):
            index = np.empty_like(step)
            rank_offset = np.empty_like(step)
            # A leaf points to itself, so finished rows only need to be filtered out every few steps.
            for _ in range(_STEPS_PER_PASS):
                np.bitwise_and(step, (1 << _RANK_SHIFT) - 1, out=index)
                index += row_starts
                step += rank_offsets.take(index, out=rank_offset, mode="wrap")
                self.steps.take(
                    np.right_shift(step, _NODE_SHIFT, out=index), out=step, mode="wrap"
                )
            leaf_steps[active] = step
            unfinished = np.flatnonzero(step & (1 << _INNER_SHIFT) > 0)
            active, row_starts, step = (
                array.take(unfinished, mode="wrap")
                for array in (active, row_starts, step)
            )
        return self.shares.take(
            (leaf_steps & ((1 << _INNER_SHIFT) - 1)) >> _RANK_SHIFT, 0
        )


def encode_rank_offsets(ranks: np.ndarray) -> np.ndarray:
    """Shift ranks into the rank field so that a :class:`Route` can add them to its steps."""
    return ranks << _RANK_SHIFT


def ballots(tree: Sequence[np.ndarray], values: np.ndarray) -> np.ndarray:
    """Return the class probabilities that a single tree predicts for each row of ``values``."""
    thresholds = collect_thresholds([tree], values.shape[1])
    return Route.of(tree, thresholds).ballots(
        encode_rank_offsets(compute_threshold_ranks(values, thresholds)),
        np.arange(len(values)),
    )
