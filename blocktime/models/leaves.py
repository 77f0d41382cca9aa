"""Bitmask lookup tables for scoring many variants of a vector with Spark's boosted trees.

Each feature value maps to a bitmask of reachable leaves. ANDing a vector's masks selects one leaf
per tree (QuickScorer; Lucchese et al., 2015). Changing a feature value replaces just one mask.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from typing import NamedTuple, Self

import numpy as np
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Row, SparkSession

from blocktime.session import new_scratch_path


def _iter_leaves(
    nodes: Mapping[int, Row],
    node: Row,
    values: Sequence[np.ndarray],
    masks: Sequence[np.ndarray],
) -> Iterator[tuple[float, Sequence[np.ndarray]]]:
    """For each leaf under ``node``, yield its prediction and masks of the ``values`` reaching it."""
    if node.leftChild < 0:
        yield node.prediction, masks
        return
    feature_idx = node.split.featureIndex
    split_values = node.split.leftCategoriesOrThreshold
    is_categorical = node.split.numCategories >= 0
    left_mask = (
        np.isin(values[feature_idx], split_values)
        if is_categorical
        else values[feature_idx] <= split_values[0]
    )
    for child_id, branch_mask in (
        (node.leftChild, left_mask),
        (node.rightChild, ~left_mask),
    ):
        child_masks = [
            *masks[:feature_idx],
            masks[feature_idx] & branch_mask,
            *masks[feature_idx + 1 :],
        ]
        yield from _iter_leaves(nodes, nodes[child_id], values, child_masks)


class LeafTables(NamedTuple):
    """Per-feature thresholds or categories (``values``) and their leaf bitmasks (``reach``).

    ``margins`` maps each byte position and byte value of a bitmask to the sum of its leaf outputs.
    """

    values: Sequence[np.ndarray]
    reach: Sequence[np.ndarray]
    margins: np.ndarray

    @classmethod
    def of(cls, spark: SparkSession, classifier: GBTClassificationModel) -> Self:
        """Build the tables from a saved copy of the model, as PySpark does not expose its nodes."""
        model_path = new_scratch_path(spark)
        classifier.save(model_path)
        trees = [{} for _ in classifier.treeWeights]
        split_points = [set() for _ in range(classifier.numFeatures)]
        nodes_df = spark.read.parquet(f"{model_path}/data").select("treeID", "nodeData")
        for tree_id, node in nodes_df.collect():
            trees[tree_id][node.id] = node
            if node.leftChild >= 0:
                levels = range(node.split.numCategories)
                split_points[node.split.featureIndex].update(
                    levels, node.split.leftCategoriesOrThreshold
                )
        # NaN represents values above all thresholds: it sorts last and goes right at every split.
        values = [np.array([*sorted(points), np.nan]) for points in split_points]
        root_masks = [np.ones(len(feature_values), bool) for feature_values in values]
        leaves = [
            (weight * prediction, *masks)
            for nodes, weight in zip(trees, classifier.treeWeights)
            for prediction, masks in _iter_leaves(nodes, nodes[0], values, root_masks)
        ]
        outputs, *masks = map(np.array, zip(*leaves))
        bitmasks = [np.ascontiguousarray(np.packbits(mask.T, axis=1)) for mask in masks]
        bit_patterns = np.unpackbits(np.arange(256, dtype=np.uint8)[None], axis=0)
        return cls(
            values,
            bitmasks,
            np.pad(outputs, (0, -len(outputs) % 8)).reshape(-1, 8) @ bit_patterns,
        )

    def variant_scores(
        self, vectors: np.ndarray, replacements: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield baseline delay probabilities, then those with each feature replaced in turn."""
        bitmasks = self._within_reach(vectors)
        yield self._probability(bitmasks)
        for feature_idx, replacement in enumerate(self._within_reach(replacements)):
            yield self._probability(
                [*bitmasks[:feature_idx], replacement, *bitmasks[feature_idx + 1 :]]
            )

    def _within_reach(self, vectors: np.ndarray) -> list[np.ndarray]:
        features = zip(self.reach, self.values, vectors.T)
        return [
            bitmasks.take(values.searchsorted(column), axis=0)
            for bitmasks, values, column in features
        ]

    def _probability(self, bitmasks: Sequence[np.ndarray]) -> np.ndarray:
        leaf_mask = reduce(np.bitwise_and, bitmasks)
        margin = sum(
            margins.take(byte) for margins, byte in zip(self.margins, leaf_mask.T)
        )
        return 1 / (1 + np.exp(-2 * margin))
