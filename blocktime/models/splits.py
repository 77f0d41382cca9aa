"""Sparsity-aware, histogram-based split finding for decision trees.

Spark's trees store and scan every element of every vector, which for one-hot routes is a thousand
times the number of non-zero entries. This module skips the zeros: the statistics for their side of
a split are the node totals minus those of the other side (Chen and Guestrin, 2016).

Each tree level is one Spark job. Tasks aggregate their rows by node and bin, the partial histograms
are shuffled and merged, and only each node's best split is collected to the driver.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple, Self

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, signum

from blocktime.models.blocks import PaddedVectors, reduce_in_partition_order
from blocktime.operators.ordering import compute_range_bounds, with_running_totals
from blocktime.session import materialize

# Matches the default maxBins of Spark's trees.
BINS_PER_SLOT = 32


def _to_sort_keys(indices: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Pack (feature index, value) pairs as complex numbers, which NumPy sorts lexicographically."""
    sort_keys = indices.astype(complex)
    sort_keys.imag = values
    return sort_keys


class Bins(NamedTuple):
    """Sorted bins for each feature's non-zero values, covering the intervals ``(lows, highs]``."""

    slots: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame) -> Self:
        """Fit a bin per distinct feature value, or weighted quantile bins if there are too many."""
        entries = df.selectExpr(
            "inline(arrays_zip(slots, slot_values)) (slot, value)", "weight"
        )
        value_weights = materialize(
            entries.filter("value <> 0")
            .groupBy("slot", "value")
            .agg(expr("sum(weight) AS weight"), expr("1L AS kinds"))
        )
        range_bounds = compute_range_bounds(value_weights, "value")
        quantile = (
            f"floor((running_weight - weight / 2) / total_weight * {BINS_PER_SLOT})"
        )
        bin_id = expr(f"IF(total_kinds <= {BINS_PER_SLOT}, running_kinds, {quantile})")
        bin_ranges = (
            with_running_totals(
                value_weights, "value", range_bounds, ["weight", "kinds"], ["slot"]
            )
            .groupBy("slot", signum("value"), bin_id)
            .agg(F.min("value").alias("least"), F.max("value").alias("most"))
            .select("slot", "least", "most")
        )
        indices, mins, maxs = (
            np.array(sorted(bin_ranges.collect()), float).reshape(-1, 3).T
        )
        lows = np.where(mins > 0, mins / 2, -np.inf)
        highs = np.where(maxs < 0, maxs / 2, np.inf)
        is_adjacent = (indices[:-1] == indices[1:]) & (
            (maxs[:-1] > 0) == (mins[1:] > 0)
        )
        lows[1:][is_adjacent] = highs[:-1][is_adjacent] = (maxs[:-1] + mins[1:])[
            is_adjacent
        ] / 2
        return cls(indices.astype(np.int32), lows, highs)

    @property
    def size(self) -> int:
        return len(self.slots)

    def find(self, vectors: PaddedVectors) -> np.ndarray:
        """Return each entry's bin index, or ``size`` for values treated as zero."""
        entry_keys = _to_sort_keys(*vectors)
        insertion_points = _to_sort_keys(self.slots, self.lows).searchsorted(entry_keys)
        upper_bounds = np.append(complex(-1), _to_sort_keys(self.slots, self.highs))
        bin_ids = np.where(
            entry_keys <= upper_bounds[insertion_points],
            insertion_points - 1,
            self.size,
        )
        return bin_ids.astype(np.min_scalar_type(self.size))

    def far_sides(self) -> np.ndarray:
        """Return the ``[start, stop)`` bin range on the non-zero side of a split at each bin."""
        bin_ids = np.arange(self.size)
        is_positive = self.highs > 0
        starts = np.where(is_positive, bin_ids, self.slots.searchsorted(self.slots))
        stops = np.where(
            is_positive, self.slots.searchsorted(self.slots, "right"), bin_ids + 1
        )
        return np.array([starts, stops], np.min_scalar_type(self.size))


class SplitHistogram(NamedTuple):
    """Sparse histogram of weights and weighted targets, keyed by ``node * (num_bins + 1) + bin``.

    The key after a node's last bin holds the node totals.
    """

    keys: np.ndarray
    weights: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, weights: np.ndarray, targets: np.ndarray) -> Self:
        """Sum weights and targets by key. Sorting is only needed when the key range is sparse."""
        unique_keys = None
        if keys.max(initial=0) > 16 * len(keys):
            unique_keys, keys = np.unique(keys, return_inverse=True)
        weights = np.bincount(keys, weights)
        targets = np.bincount(keys, targets)
        non_empty = np.flatnonzero(weights > 0)
        return cls(
            non_empty if unique_keys is None else unique_keys[non_empty],
            weights[non_empty],
            targets[non_empty],
        )


class Splits(NamedTuple):
    """The ``nodes`` to split, their non-zero-side bin ranges and their children's mean targets."""

    nodes: np.ndarray
    starts: np.ndarray
    spans: np.ndarray
    child_means: np.ndarray
    overall_mean: float


class Tree(NamedTuple):
    """A decision tree stored in level order. The last ``open_nodes`` nodes may still be split.

    ``children`` holds each node's left child, and the right child follows it. A row goes right if
    it has an entry in the bin range ``[start, start + span)``. A leaf points to itself.
    """

    starts: np.ndarray
    spans: np.ndarray
    children: np.ndarray
    means: np.ndarray
    open_nodes: int = 0

    def leaves(self, binned: np.ndarray) -> np.ndarray:
        """Return the index of the leaf node that each row reaches."""
        starts = self.starts.astype(binned.dtype)
        spans = self.spans.astype(binned.dtype)
        nodes = np.zeros(binned.shape[1], int)
        while (span := spans.take(nodes)).any():
            # Unsigned subtraction wraps for bins below the start, so one test checks both bounds.
            nodes = self.children.take(nodes) + (
                binned - starts.take(nodes) < span
            ).any(axis=0)
        return nodes

    def predict(self, binned: np.ndarray) -> np.ndarray:
        return self.means.take(self.leaves(binned))

    def tally(
        self,
        binned: np.ndarray,
        weights: np.ndarray,
        targets: np.ndarray,
        num_bins: int,
        entry_filter: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
    ) -> SplitHistogram:
        """Build the histogram for the open nodes, optionally filtering the (node, bin) pairs."""
        nodes = self.leaves(binned) - (len(self.means) - self.open_nodes)
        weights, nodes = weights * (nodes >= 0), nodes.clip(0)
        stats = (weights, weights * targets)
        keys = (nodes * (num_bins + 1) + binned).ravel()
        if entry_filter is None:
            histogram = SplitHistogram.of(
                keys, *[np.tile(stat, len(binned)) for stat in stats]
            )
        else:
            entries = np.flatnonzero(entry_filter(nodes, binned))
            histogram = SplitHistogram.of(
                keys[entries], *[stat[entries % len(nodes)] for stat in stats]
            )
        is_non_zero = histogram.keys % (num_bins + 1) < num_bins
        totals = SplitHistogram.of(nodes, *stats)
        totals = totals._replace(keys=totals.keys * (num_bins + 1) + num_bins)
        return SplitHistogram(
            *[
                np.append(field[is_non_zero], total)
                for field, total in zip(histogram, totals)
            ]
        )

    def deepen(self, splits: Splits) -> Self:
        """Return a new tree extended by one level using ``splits``."""
        num_nodes = len(self.means)
        num_added = 2 * len(splits.nodes)
        starts = np.pad(self.starts, (0, num_added))
        spans = np.pad(self.spans, (0, num_added))
        children = np.append(self.children, np.arange(num_nodes, num_nodes + num_added))
        parents = num_nodes - self.open_nodes + splits.nodes
        starts[parents], spans[parents] = splits.starts, splits.spans
        children[parents] = np.arange(num_nodes, num_nodes + num_added, 2)
        means = np.append(
            self.means if num_nodes > 1 else splits.overall_mean, splits.child_means
        )
        return Tree(starts, spans, children, means, num_added)


def _find_best_splits(split_ranges: np.ndarray, histogram: SplitHistogram) -> Splits:
    """Find each node's split with the largest variance reduction, taking the first on ties.

    For binary targets this is equivalent to using Gini impurity.
    """
    num_bins = split_ranges.shape[1]
    nodes, bin_ids = np.divmod(
        histogram.keys[histogram.keys % (num_bins + 1) < num_bins], num_bins + 1
    )
    stats = np.array([histogram.weights, histogram.targets], float)
    prefix_sums = np.pad(stats.cumsum(axis=1), ((0, 0), (1, 0)))
    starts, stops = bin_ranges = split_ranges[:, bin_ids].astype(int)
    start_idx, stop_idx = histogram.keys.searchsorted(
        nodes * (num_bins + 1) + bin_ranges
    )
    node_stats = stats[
        :, histogram.keys.searchsorted(nodes * (num_bins + 1) + num_bins)
    ]
    right_stats = prefix_sums[:, stop_idx] - prefix_sums[:, start_idx]
    left_stats = node_stats - right_stats
    overall_stats = stats[:, histogram.keys % (num_bins + 1) == num_bins].sum(axis=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        overall_mean = overall_stats[1] / overall_stats[0]
        means = np.array(
            [left_stats[1] / left_stats[0], right_stats[1] / right_stats[0]]
        )
        gains = left_stats[0] * right_stats[0] * (means[0] - means[1]) ** 2
    candidates = np.flatnonzero(gains > 0)
    ranked = candidates[np.lexsort((-gains[candidates], nodes[candidates]))]
    best = ranked[np.unique(nodes[ranked], return_index=True)[1]]
    return Splits(
        nodes[best], starts[best], (stops - starts)[best], means.T[best], overall_mean
    )


def _merge(histograms: Iterable[Sequence[np.ndarray]]) -> tuple[np.ndarray, ...]:
    return tuple(SplitHistogram.of(*map(np.concatenate, zip(*histograms))))


def _aggregate_partition(
    tally: Callable, trees: dict[int, Tree], blocks: Iterable
) -> Iterator[list]:
    block_histograms = [
        [tally(tree_id, tree, block) for tree_id, tree in trees.items()]
        for block in blocks
    ]
    yield _merge_per_tree(block_histograms)


def _merge_per_tree(shares: Iterable[list]) -> list:
    return [_merge(histograms) for histograms in zip(*filter(None, shares))]


def grow(
    blocks: RDD,
    bins: Bins,
    num_trees: int,
    max_depth: int,
    tally: Callable[[int, Tree, tuple], SplitHistogram],
) -> list[Tree]:
    """Grow all trees level by level. ``tally(tree_id, tree, block)`` builds a block's histogram."""
    split_ranges = bins.far_sides()
    trees = [Tree(*np.zeros((3, 1), int), np.zeros(1), open_nodes=1)] * num_trees
    for _ in range(max(max_depth, 1)):
        active_trees = {
            tree_id: tree for tree_id, tree in enumerate(trees) if tree.open_nodes
        }
        if not active_trees:
            break
        partial_histograms = blocks.mapPartitions(
            partial(_aggregate_partition, tally, active_trees)
        )
        histograms = reduce_in_partition_order(
            partial_histograms, _merge_per_tree
        ).flatMap(iter)
        best_splits = histograms.map(
            lambda hist: tuple(_find_best_splits(split_ranges, SplitHistogram(*hist)))
        ).collect()
        histograms.cleanShuffleDependencies()
        for tree_id, (*split_fields, overall_mean) in zip(active_trees, best_splits):
            applied_fields = (
                split_fields if max_depth else [field[:0] for field in split_fields]
            )
            trees[tree_id] = trees[tree_id].deepen(
                Splits(*applied_fields, overall_mean)
            )
    return trees
