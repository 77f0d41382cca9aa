"""Shared utilities for learners that process blocks of sparse vectors as NumPy arrays."""

import math
from abc import abstractmethod
from collections.abc import Callable, Iterable, Iterator
from operator import itemgetter
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, lit, when

from blocktime.functions.vectors import non_zero_entries

T = TypeVar("T")

# Maximum number of partial sums combined by one task.
SHARES_PER_TASK = 64


class PaddedVectors(NamedTuple):
    """Sparse vectors, one per column, zero-padded to the same number of entries."""

    slots: np.ndarray
    values: np.ndarray


def pad_vectors(slots: pa.ListArray, values: pa.ListArray) -> PaddedVectors:
    """Build padded vectors from Arrow lists of their non-zero entries' indices and values."""
    lengths = slots.value_lengths().to_numpy()
    entry_mask = np.arange(lengths.max()) < lengths[:, None]
    padded = PaddedVectors(
        np.zeros(entry_mask.T.shape, np.int32), np.zeros(entry_mask.T.shape)
    )
    padded.slots.T[entry_mask] = slots.flatten().to_numpy()
    padded.values.T[entry_mask] = values.flatten().to_numpy()
    return padded


def reduce_in_partition_order(partials: RDD, combine: Callable[[list[T]], T]) -> RDD:
    """Tree-reduce one partial sum per partition to a total, without collecting to the driver.

    Partial sums are combined in partition order, so floating-point rounding is deterministic.
    """

    def key_by_reducer(
        partition_id: int, values: Iterable[T]
    ) -> Iterator[tuple[int, tuple[int, T]]]:
        return (
            (partition_id // SHARES_PER_TASK, (partition_id, value)) for value in values
        )

    def combine_in_order(indexed_values: Iterable[tuple[int, T]]) -> Iterator[T]:
        yield combine([value for _, value in sorted(indexed_values, key=itemgetter(0))])

    while partials.getNumPartitions() > 1:
        n_reducers = math.ceil(partials.getNumPartitions() / SHARES_PER_TASK)
        shuffled = partials.mapPartitionsWithIndex(key_by_reducer).partitionBy(
            n_reducers, int
        )
        partials = shuffled.values().mapPartitions(combine_in_order)
    return partials


class BlockModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Base model that adds a ``probability`` vector (on time, delayed), as Spark classifiers do."""

    @abstractmethod
    def _scorer(self) -> Callable[[PaddedVectors], np.ndarray]:
        """Return the function that executors call to compute a block's delay probabilities."""

    def delay_probability(self, should_score: Column) -> Column:
        """Score ``features`` where ``should_score`` holds. Other rows skip scoring and get null."""
        score_fn = self._scorer()

        @arrow_udf("double")
        def probability(slots: pa.Array, values: pa.Array) -> pa.Array:
            scores = np.zeros(len(slots))
            is_valid = slots.is_valid().to_numpy(zero_copy_only=False)
            if is_valid.any():
                scores[is_valid] = score_fn(
                    pad_vectors(slots.drop_null(), values.drop_null())
                )
            return pa.array(scores)

        _, *entry_cols = non_zero_entries("features")
        return when(
            should_score, probability(*[when(should_score, col) for col in entry_cols])
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return (
            dataset.withColumn("probability", self.delay_probability(lit(True)))
            .withColumn("probability", expr("array(1 - probability, probability)"))
            .withColumn("probability", array_to_vector(F.col("probability")))
        )
