"""Supported classifiers and their hyperparameters."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassifier, LinearSVC, RandomForestClassifier

from blocktime.functions.draws import SEED
from blocktime.models.factor_machine import FactorizationMachine
from blocktime.models.trees import SparseBoosting, SparseForest
from blocktime.operators.features import Encoding, FeatureEncoder

MIN_BINS_FOR_INDEXES = 400


@dataclass(frozen=True)
class Learner:
    """An estimator class that supports sample weights, with its hyperparameters.

    ``undecided_score`` is the decision threshold: higher scores predict a delay. A learner that
    ``resamples`` its rows needs one row per flight; the others fit the same model on aggregated
    examples. If set, ``sparse_estimator`` is used for one-hot vectors, whose zeros ``estimator``
    would store and scan. It always trains on aggregated examples.
    """

    name: str
    estimator: type[Estimator]
    params: Mapping[str, Any]
    undecided_score: float = 0.5
    resamples: bool = False
    sparse_estimator: type[Estimator] | None = None

    def is_sparse(self, encoder: FeatureEncoder) -> bool:
        """Return whether ``sparse_estimator`` should be used with ``encoder``."""
        return (
            bool(self.sparse_estimator)
            and encoder.feature_set.encoding == Encoding.ONE_HOT
        )

    def build(self, encoder: FeatureEncoder) -> Estimator:
        """Create the estimator for ``encoder``'s vectors. Trees need one bin per category."""
        if self.is_sparse(encoder):
            return self.sparse_estimator(weightCol="weight", **self.params)
        estimator = self.estimator(weightCol="weight", **self.params)
        if encoder.feature_set.encoding == Encoding.INDEX:
            estimator.setMaxBins(max(MIN_BINS_FOR_INDEXES, encoder.max_levels))
        return estimator


def boosted_trees(trees: int = 20, depth: int = 5) -> Learner:
    """Create a gradient-boosted trees learner."""
    params = {"maxIter": trees, "maxDepth": depth, "seed": SEED}
    return Learner(
        "boosted_trees", GBTClassifier, params, sparse_estimator=SparseBoosting
    )


def random_forest(trees: int = 20, depth: int = 5) -> Learner:
    """Create a random forest learner. Each tree uses its own bootstrap sample of the flights."""
    params = {"numTrees": trees, "maxDepth": depth, "seed": SEED}
    return Learner(
        "random_forest",
        RandomForestClassifier,
        params,
        resamples=True,
        sparse_estimator=SparseForest,
    )


def linear_svc(iterations: int = 10, tolerance: float = 1e-6) -> Learner:
    """Create a linear SVC learner that stops early once it converges within ``tolerance``."""
    params = {"maxIter": iterations, "tol": tolerance}
    return Learner("linear_svc", LinearSVC, params, undecided_score=0.0)


def factor_machine(step: float, iterations: int = 100, num_factors: int = 4) -> Learner:
    """Create a factorization machine learner. Features should be scaled to [0, 1]."""
    params = {
        "stepSize": step,
        "maxIter": iterations,
        "factorSize": num_factors,
        "seed": SEED,
    }
    return Learner("factor_machine", FactorizationMachine, params)
