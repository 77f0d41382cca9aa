"""Train classifiers on labelled flights and use them for scoring.

Schedules repeat daily, so there are far fewer distinct combinations of features and label than
there are flights. Training and evaluation therefore use *examples*: one row per combination,
weighted by its ``flights`` count. The loss is the same as over all flights, but iterative learners
scan a table that barely grows with the history. Examples are expanded to one row per flight only
for a random forest on category indexes, which bootstraps rows.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml import Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from blocktime.functions.vectors import as_categorical, positive_class_score
from blocktime.models.blocks import BlockModel
from blocktime.models.learners import Learner
from blocktime.operators.features import FeatureEncoder, FeatureSet
from blocktime.session import materialize

FLIGHT_COUNT_COL = "flights"

# Minimum feature values per task. Learners run hundreds of short stages, where the overhead of
# smaller tasks outweighs the extra parallelism.
MIN_VALUES_PER_TASK = 150_000
# Limits memory use per task. A row stores one value per column, regardless of its vector size.
MAX_ROWS_PER_TASK = 500_000
# Task count within these limits. Tree learners sample per partition, so this must not depend on
# the available cores, or the same data would produce different models on different clusters.
DEFAULT_NUM_TASKS = 8
# When an example is expanded, its flights are distributed across tasks in bundles of this size.
FLIGHTS_PER_BUNDLE = 1000


def merge_examples(
    rows: DataFrame, columns: Sequence[Column | str], flights_per_row: str = "1"
) -> DataFrame:
    """Group by ``columns`` and ``is_delayed`` and count the flights in each group."""
    return rows.groupBy(*columns, "is_delayed").agg(
        expr(f"sum({flights_per_row}) AS {FLIGHT_COUNT_COL}")
    )


@dataclass(frozen=True)
class DelayModel:
    """An encoder and a classifier. With no training data, the classifier is None and scores are null."""

    encoder: FeatureEncoder
    classifier: Model | None

    def score(self, df: DataFrame, output_col: str = "score") -> DataFrame:
        """Add a score column, which is null for categories not seen in training.

        The score is the delay probability, or the signed margin for non-probabilistic classifiers.
        """
        return self.score_encoded(self.encoder.transform(df), output_col).select(
            *df.columns, output_col
        )

    def score_encoded(
        self, encoded_df: DataFrame, output_col: str = "score"
    ) -> DataFrame:
        """Score already encoded rows, so that several models can share one encoding step."""
        if self.classifier is None:
            return encoded_df.withColumn(output_col, lit(None).cast("double"))
        if isinstance(self.classifier, BlockModel):
            return encoded_df.withColumn(
                output_col, self.classifier.delay_probability(col("is_known"))
            )
        # Copying drops the training summary, which references the session and is not serializable.
        predictions_df = self.classifier.copy().transform(encoded_df)
        prediction_col = (
            "probability"
            if "probability" in predictions_df.columns
            else "rawPrediction"
        )
        score = when(col("is_known"), positive_class_score(col(prediction_col)))
        return predictions_df.select(*encoded_df.columns, score.alias(output_col))


@dataclass(frozen=True)
class TrainingSet:
    """Training examples and their fitted encoder, reusable across learners.

    ``vectors`` holds the ``features``, ``label`` and ``weight`` of the examples.
    """

    encoder: FeatureEncoder
    examples: DataFrame
    vectors: DataFrame

    @classmethod
    def from_flights(cls, flights_df: DataFrame, feature_set: FeatureSet) -> Self:
        """Aggregate labelled flights into examples and encode them."""
        examples_df = materialize(merge_examples(flights_df, feature_set.columns))
        return cls.from_examples(examples_df, feature_set)

    @classmethod
    def from_examples(
        cls,
        examples_df: DataFrame,
        feature_set: FeatureSet,
        class_weight: Column | None = None,
    ) -> Self:
        """Fit the encoder on materialized examples and encode them."""
        encoder = feature_set.fit(examples_df, FLIGHT_COUNT_COL)
        merged_df = merge_examples(examples_df, feature_set.columns, FLIGHT_COUNT_COL)
        merged_df = merged_df.withColumn(
            "weight", lit(1.0) if class_weight is None else class_weight
        )
        encoded_df = _encode_and_repartition(merged_df, encoder, examples_df.count())
        return cls(
            encoder,
            merged_df,
            _to_training_vectors(encoded_df, col("weight") * col(FLIGHT_COUNT_COL)),
        )

    def fit(self, learner: Learner) -> DelayModel:
        """Train a model with the given learner."""
        if self.encoder.max_levels == 0:
            return DelayModel(self.encoder, None)
        needs_row_per_flight = learner.resamples and not learner.is_sparse(self.encoder)
        vectors_df = self._single_flights() if needs_row_per_flight else self.vectors
        return DelayModel(self.encoder, learner.build(self.encoder).fit(vectors_df))

    def _single_flights(self) -> DataFrame:
        """Expand examples to one vector per flight, splitting frequent examples to avoid skew."""
        bundle_offsets = expr(
            f"explode(sequence(0, {FLIGHT_COUNT_COL} - 1, {FLIGHTS_PER_BUNDLE}))"
        )
        num_flights = self.examples.agg(F.sum(FLIGHT_COUNT_COL)).first()[0]
        bundles_df = self.examples.withColumn("start", bundle_offsets)
        bundles_df = _encode_and_repartition(
            bundles_df, self.encoder, num_flights, "start"
        )
        bundle_size_sql = (
            f"int(least({FLIGHT_COUNT_COL} - start, {FLIGHTS_PER_BUNDLE}))"
        )
        exploded_df = bundles_df.selectExpr(
            "*", f"explode(array_repeat(0, {bundle_size_sql}))"
        )
        return _to_training_vectors(exploded_df, col("weight"))


def _encode_and_repartition(
    examples_df: DataFrame, encoder: FeatureEncoder, num_rows: int, *extra_keys: str
) -> DataFrame:
    """Encode, repartition and sort by value, so the model does not depend on the input layout."""
    num_values = num_rows * encoder.vector_size
    preferred_partitions = min(DEFAULT_NUM_TASKS, num_values // MIN_VALUES_PER_TASK)
    num_partitions = max(
        1, preferred_partitions, math.ceil(num_rows / MAX_ROWS_PER_TASK)
    )
    partition_keys = [*encoder.feature_set.columns, "is_delayed", *extra_keys]
    return (
        encoder.transform(examples_df)
        .repartition(num_partitions, *partition_keys)
        .sortWithinPartitions(*partition_keys)
    )


def _to_training_vectors(encoded_df: DataFrame, weight: Column) -> DataFrame:
    """Select the training columns and checkpoint them to avoid recomputation on executor loss."""
    label = as_categorical(col("is_delayed"), "label", 2)
    return materialize(encoded_df.select("features", label, weight.alias("weight")))
