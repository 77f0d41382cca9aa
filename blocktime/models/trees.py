"""Tree classifiers for weighted one-hot vectors, following the semantics of Spark ML's trees."""

import math
import pickle
import zlib
from abc import abstractmethod
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Estimator
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasMaxIter, HasSeed, HasStepSize, HasWeightCol
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count

from blocktime.functions.vectors import non_zero_entries
from blocktime.models.blocks import BlockModel, PaddedVectors, pad_vectors
from blocktime.models.splits import Bins, SplitHistogram, Tree, grow

ROWS_PER_BLOCK = 65_536
# Below this many rows (counted once per tree), task startup takes longer than the computation.
MIN_ROWS_PER_TASK = 150_000
# At most this many boosting rounds of margins are recomputed after an executor is lost.
ROUNDS_PER_CHECKPOINT = 10
# Targets are rounded to multiples of this, so sums are exact in any order and equal-gain splits tie.
TARGET_UNIT = 2.0**-24


def _build_blocks(
    bins: Bins, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Convert a partition to one row per pickled block of arrays, regardless of Arrow batch size."""
    batches = list(batches)
    for offset in range(0, sum(map(len, batches)), ROWS_PER_BLOCK):
        table = pa.Table.from_batches(batches).slice(offset, ROWS_PER_BLOCK)
        slots, values, labels, weights = (
            column.combine_chunks() for column in table.columns
        )
        block = (
            bins.find(pad_vectors(slots, values)),
            labels.to_numpy() == 1,
            weights.to_numpy(),
        )
        yield pa.record_batch({"block": [pickle.dumps(block)]})


class _TreesModel(BlockModel):
    bins = Param(Params._dummy(), "bins", "the arrays of the bins, as lists")
    trees = Param(Params._dummy(), "trees", "the arrays of each tree, as lists")

    def __init__(self, bins: Sequence[np.ndarray] = (), trees: Sequence[Tree] = ()):
        super().__init__()
        self._set(
            bins=[array.tolist() for array in bins],
            trees=[[array.tolist() for array in tree[:-1]] for tree in trees],
        )

    def _arrays(self) -> tuple[Bins, list[Tree]]:
        trees = [Tree(*map(np.array, tree)) for tree in self.getOrDefault(self.trees)]
        return Bins(*map(np.array, self.getOrDefault(self.bins))), trees


def _sum_predictions(
    bins: Bins, trees: Sequence[Tree], vectors: PaddedVectors
) -> np.ndarray:
    binned = bins.find(vectors)
    return sum(tree.predict(binned) for tree in trees)


class _TreesEstimator(Estimator, HasSeed, HasWeightCol):
    """Base estimator for tree ensembles that predict ``label`` from the ``features`` vector."""

    maxDepth = Param(
        Params._dummy(), "maxDepth", "most splits between a root and a leaf"
    )

    def __init__(self, **params):
        super().__init__()
        self._setDefault(maxDepth=5, seed=0, weightCol="weight")
        self._set(**params)

    def _trees_at_once(self) -> int:
        return 1

    @abstractmethod
    def _learn(self, blocks: RDD, bins: Bins, vector_size: int) -> _TreesModel:
        """Fit a model on cached blocks of binned features, labels and weights."""

    def _fit(self, dataset: DataFrame) -> _TreesModel:
        weight = col(self.getWeightCol()).cast("double").alias("weight")
        training_df = dataset.select(*non_zero_entries("features"), "label", weight)
        num_rows, vector_size = training_df.agg(
            count("*"), F.max("vector_size")
        ).first()
        bins = Bins.fit(training_df)
        num_partitions = max(num_rows * self._trees_at_once() // MIN_ROWS_PER_TASK, 1)
        serialized_df = training_df.drop("vector_size").mapInArrow(
            partial(_build_blocks, bins), "block binary"
        )
        blocks = serialized_df.coalesce(num_partitions).rdd.keys().map(pickle.loads)
        try:
            return self._learn(
                blocks.persist(StorageLevel.MEMORY_AND_DISK), bins, vector_size
            )
        finally:
            blocks.unpersist()


def _delay_probability(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins)) / 2


def _build_residual_histogram(
    bins: int, _: int, tree: Tree, block: tuple
) -> SplitHistogram:
    """Build a block's split histogram of boosting targets.

    The first tree fits the label as -1 or 1. Later trees fit the negative gradient of the log loss.
    """
    binned, is_delayed, weights, *margins = block
    targets = (
        4 * (is_delayed - _delay_probability(*margins))
        if margins
        else 2.0 * is_delayed - 1
    )
    return tree.tally(
        binned, weights, np.rint(targets / TARGET_UNIT) * TARGET_UNIT, bins
    )


def _update_margins(tree: Tree, block: tuple) -> tuple:
    binned, is_delayed, weights, *margins = block
    return binned, is_delayed, weights, sum(margins, tree.predict(binned))


class SparseBoostingModel(_TreesModel):
    """Gradient-boosted trees whose predictions sum to half the log odds of a delay."""

    def contributions(self) -> list[Column]:
        """Return one column per tree with its contribution to the margin for ``features``."""
        bins, trees = self._arrays()

        @arrow_udf("array<double>")
        def predict_per_tree(slots: pa.Array, values: pa.Array) -> pa.Array:
            binned = bins.find(pad_vectors(slots, values))
            return pa.array(
                list(np.column_stack([tree.predict(binned) for tree in trees]))
            )

        predictions = predict_per_tree(*non_zero_entries("features")[1:])
        return [predictions[tree_index] for tree_index in range(len(trees))]

    def _scorer(self) -> Callable[[PaddedVectors], np.ndarray]:
        bins, trees = self._arrays()
        return lambda vectors: _delay_probability(
            _sum_predictions(bins, trees, vectors)
        )


class SparseBoosting(_TreesEstimator, HasMaxIter, HasStepSize):
    """Gradient-boosted trees with the same loss, step sizes and splits as ``GBTClassifier``."""

    def __init__(self, **params):
        super().__init__(**params)
        self._setDefault(maxIter=20, stepSize=0.1)

    def _learn(self, blocks: RDD, bins: Bins, vector_size: int) -> SparseBoostingModel:
        max_depth = self.getOrDefault(self.maxDepth)
        build_histogram = partial(_build_residual_histogram, bins.size)
        trees, previous_blocks = [], blocks
        try:
            for iteration in range(self.getMaxIter()):
                if iteration:
                    previous_blocks, blocks = blocks, blocks.map(
                        partial(_update_margins, trees[-1])
                    )
                    blocks.persist(StorageLevel.MEMORY_AND_DISK)
                    if iteration % ROUNDS_PER_CHECKPOINT == 0:
                        blocks.checkpoint()
                [tree] = grow(blocks, bins, 1, max_depth, build_histogram)
                if iteration:
                    previous_blocks.unpersist()
                    tree = tree._replace(means=tree.means * self.getStepSize())
                trees.append(tree)
        finally:
            previous_blocks.unpersist()
            blocks.unpersist()
        return SparseBoostingModel(bins, trees)


def _build_bootstrap_histogram(
    seed: int,
    slots: np.ndarray,
    vector_size: int,
    offered: int,
    number: int,
    tree: Tree,
    block,
) -> SplitHistogram:
    """Build the split histogram of a bootstrap sample, with ``offered`` random features per node.

    Sampling is seeded from the block's checksums, so it is stable across tree levels and retries.
    """
    binned, is_delayed, flight_counts = block
    checksums = [zlib.crc32(np.ascontiguousarray(array)) for array in block]
    bootstrap_counts = np.random.default_rng([seed, number, *checksums]).poisson(
        flight_counts
    )
    sampled_indices = np.flatnonzero(bootstrap_counts)

    rng = np.random.default_rng([seed, number, len(tree.means)])
    feature_subsets = [
        rng.choice(vector_size, offered, replace=False) for _ in range(tree.open_nodes)
    ]
    feature_subsets += np.arange(tree.open_nodes)[:, None] * vector_size

    def is_in_feature_subset(nodes: np.ndarray, bins: np.ndarray) -> np.ndarray:
        return np.isin(
            nodes * vector_size + np.append(slots, 0).take(bins), feature_subsets
        )

    sample = (
        binned.take(sampled_indices, axis=1),
        bootstrap_counts[sampled_indices].astype(float),
        is_delayed[sampled_indices],
    )
    return tree.tally(*sample, len(slots), is_in_feature_subset)


class SparseForestModel(_TreesModel):
    """A random forest whose mean tree prediction is the delay probability."""

    def _scorer(self) -> Callable[[PaddedVectors], np.ndarray]:
        bins, trees = self._arrays()
        return lambda vectors: _sum_predictions(bins, trees, vectors) / max(
            len(trees), 1
        )


class SparseForest(_TreesEstimator):
    """A random forest like ``RandomForestClassifier`` that treats weights as flight counts.

    Each tree samples each flight Poisson(1) times. For ``n`` identical flights, the draws sum to a
    single Poisson(``n``) draw, so examples do not need to be expanded to one row per flight.
    """

    numTrees = Param(Params._dummy(), "numTrees", "number of trees")

    def __init__(self, **params):
        super().__init__(**params)
        self._setDefault(numTrees=20)

    def _trees_at_once(self) -> int:
        return self.getOrDefault(self.numTrees)

    def _learn(self, blocks: RDD, bins: Bins, vector_size: int) -> SparseForestModel:
        num_trees = self._trees_at_once()
        features_per_node = (
            math.ceil(math.sqrt(vector_size)) if num_trees > 1 else vector_size
        )
        build_histogram = partial(
            _build_bootstrap_histogram,
            self.getSeed(),
            bins.slots,
            vector_size,
            features_per_node,
        )
        trees = grow(
            blocks, bins, num_trees, self.getOrDefault(self.maxDepth), build_histogram
        )
        # Drop trees with an empty bootstrap sample, since they cannot make predictions.
        return SparseForestModel(
            bins, [tree for tree in trees if not np.isnan(tree.means[0])]
        )
