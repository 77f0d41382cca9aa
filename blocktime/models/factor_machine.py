"""A factorization machine classifier (Rendle, 2010) that supports sample weights.

Spark's ``FMClassifier`` ignores weights, so each of its iterations has to scan every flight.
With weights, flights with the same features and label aggregate into one row, and the cost of an
iteration no longer grows with the length of the history. The model, logistic loss, initialization
and full-batch Adam updates are standard.

The coefficient matrix has one column per feature index: its linear weight, then its latent
factors. An extra column holds the intercept in its first row. The matrix grows with the number of
categories, so it stays on the executors during training and is collected to the driver only once.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Estimator
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import (
    HasMaxIter,
    HasSeed,
    HasStepSize,
    HasTol,
    HasWeightCol,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from blocktime.functions.vectors import non_zero_entries
from blocktime.models.blocks import (
    BlockModel,
    PaddedVectors,
    reduce_in_partition_order,
    pad_vectors,
)
from blocktime.session import get_shared_dir

INIT_STD = 0.01
# Adam's decay rates and its guard against division by zero (Kingma and Ba, 2015).
BETA_1, BETA_2, EPSILON = 0.9, 0.999, 1e-8

# A block's intermediate arrays should fit in the CPU cache.
ROWS_PER_BLOCK = 2048
# With fewer rows, task startup overhead exceeds the compute time.
MIN_ROWS_PER_TASK = 15_000
# Limits both the steps recomputed after an executor failure and the shuffle files retained.
STEPS_PER_CHECKPOINT = 10


def _forward(
    vectors: PaddedVectors, coefficients: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's delay probability and its margin's partial derivative per term."""
    terms = coefficients.take(vectors.slots, axis=1) * vectors.values
    sums = terms.sum(axis=1, keepdims=True)
    term_grads = sums - terms
    interactions = np.einsum("fer,fer->r", terms[1:], term_grads[1:]) / 2
    margin = coefficients[0, -1] + sums[0, 0] + interactions
    term_grads[0] = 1
    return np.exp(-np.logaddexp(0, -margin)), term_grads


def _compute_gradient(
    coefficients: np.ndarray, blocks: Iterable[bytes]
) -> Iterator[np.ndarray]:
    """Yield the gradient of one partition's weighted logistic loss."""
    gradient = np.zeros(coefficients.shape)
    for indices, values, labels, weights in map(pickle.loads, blocks):
        vectors = PaddedVectors(indices, values)
        probability, term_grads = _forward(vectors, coefficients)
        error = weights * (probability - labels)
        term_grads *= vectors.values * error
        for gradient_row, contributions in zip(gradient, term_grads):
            gradient_row += np.bincount(
                vectors.slots.ravel(), contributions.ravel(), len(gradient_row)
            )
        gradient[0, -1] += error.sum()
    yield gradient


def _build_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split Arrow batches into blocks of NumPy arrays, yielding one pickled row per block."""
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_BLOCK):
            indices, values, labels, weights = batch.slice(
                start, ROWS_PER_BLOCK
            ).columns
            block = (
                *pad_vectors(indices, values),
                labels.to_numpy(),
                weights.to_numpy(),
            )
            yield pa.record_batch({"block": [pickle.dumps(block)]})


def _norm(matrix: np.ndarray) -> float:
    return math.sqrt(np.square(matrix).sum())


def _total_gradient(partitions: RDD, state: RDD) -> RDD:
    """Sum gradients over the cached blocks. An RDD avoids query planning and conversion per pass."""

    def compute_partition_gradient(blocks_and_state: tuple) -> Iterator[np.ndarray]:
        blocks, (coefficients, *_) = blocks_and_state
        return _compute_gradient(coefficients, blocks)

    return reduce_in_partition_order(
        partitions.cartesian(state).flatMap(compute_partition_gradient), sum
    )


def _init_state(shape: tuple[int, int], seed: int) -> tuple:
    """Return the initial optimizer state: coefficients, Adam's two moments and a done flag."""
    coefficients = np.random.default_rng(seed).normal(0, INIT_STD, shape)
    coefficients[0] = coefficients[:, -1] = 0
    return coefficients, np.zeros(shape), np.zeros(shape), False


def _final_coefficients(state: tuple) -> np.ndarray | None:
    coefficients, *_, is_done = state
    return coefficients if is_done else None


class _AdamOptimizer(NamedTuple):
    """Settings and update rule for full-batch Adam."""

    steps: int
    step_size: float
    tolerance: float
    total_weight: float

    def advance(self, step: int, state_and_gradient: tuple) -> tuple:
        """Apply one Adam update using the summed gradient and return the new state."""
        (coefficients, first_moment, second_moment, _), gradient_sum = (
            state_and_gradient
        )
        gradient = gradient_sum / self.total_weight
        first_moment = first_moment + (1 - BETA_1) * (gradient - first_moment)
        second_moment = second_moment + (1 - BETA_2) * (gradient**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - BETA_2**step)) + EPSILON
        update = self.step_size * first_moment / (1 - BETA_1**step) / scale
        coefficients = coefficients - update
        has_converged = _norm(update) < self.tolerance * max(_norm(coefficients), 1)
        return (
            coefficients,
            first_moment,
            second_moment,
            has_converged or step == self.steps,
        )


class FactorizationMachine(
    Estimator, HasMaxIter, HasSeed, HasStepSize, HasTol, HasWeightCol
):
    """Fits a factorization machine that predicts ``label`` from the ``features`` vector column."""

    factorSize = Param(
        Params._dummy(), "factorSize", "number of factors per vector position"
    )

    def __init__(self, **params):
        super().__init__()
        self._setDefault(
            factorSize=4,
            maxIter=100,
            seed=0,
            stepSize=0.1,
            tol=1e-6,
            weightCol="weight",
        )
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> "FactorMachineModel":
        sparse_df = dataset.select(
            *non_zero_entries("features"), "label", self.getWeightCol()
        )
        row_count, vector_size, total_weight = sparse_df.agg(
            count("*"), F.max("vector_size"), F.sum(self.getWeightCol())
        ).first()
        coalesced_df = sparse_df.drop("vector_size").coalesce(
            max(row_count // MIN_ROWS_PER_TASK, 1)
        )
        partitions = (
            coalesced_df.mapInArrow(_build_blocks, "block binary").rdd.keys().glom()
        )
        get_shared_dir(dataset.sparkSession)
        try:
            partitions.persist(StorageLevel.MEMORY_AND_DISK)
            return FactorMachineModel(
                self._descend(partitions, vector_size, total_weight).tolist()
            )
        finally:
            partitions.unpersist()

    def _descend(
        self, partitions: RDD, vector_size: int, total_weight: float
    ) -> np.ndarray:
        shape = (self.getOrDefault(self.factorSize) + 1, vector_size + 1)
        optimizer = _AdamOptimizer(
            self.getMaxIter(), self.getStepSize(), self.getTol(), total_weight
        )
        if optimizer.steps < 1:
            return _init_state(shape, self.getSeed())[0]
        seed_rdd = partitions.context.parallelize([self.getSeed()], 1)
        prev_state = state = seed_rdd.map(partial(_init_state, shape))
        try:
            for step in range(1, optimizer.steps + 1):
                gradient_sum = _total_gradient(partitions, state)
                prev_state, state = state, state.cartesian(gradient_sum).map(
                    partial(optimizer.advance, step)
                )
                state.persist(StorageLevel.MEMORY_AND_DISK)
                if step % STEPS_PER_CHECKPOINT == 0:
                    state.checkpoint()
                [coefficients] = state.map(_final_coefficients).collect()
                prev_state.unpersist()
                if step % STEPS_PER_CHECKPOINT == 0 or coefficients is not None:
                    gradient_sum.cleanShuffleDependencies()
                if coefficients is not None:
                    break
        finally:
            prev_state.unpersist()
            state.unpersist()
        return coefficients


class FactorMachineModel(BlockModel):
    """A fitted factorization machine."""

    coefficients = Param(
        Params._dummy(), "coefficients", "the matrix, as a list of its rows"
    )

    def __init__(self, coefficients: Sequence[Sequence[float]] = ()):
        super().__init__()
        self._set(coefficients=coefficients)

    def _scorer(self) -> Callable[[PaddedVectors], np.ndarray]:
        coefficients = np.array(self.getOrDefault(self.coefficients))
        return lambda vectors: _forward(vectors, coefficients)[0]
