"""Experiment workflow: clean, split, balance, validate, train, test and report."""

import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, expr, inline, lit, struct, when

from blocktime.models.learners import Learner
from blocktime.models.training import (
    FLIGHT_COUNT_COL,
    DelayModel,
    TrainingSet,
    merge_examples,
)
from blocktime.models.validation import ValidationStrategy, mean_area, validate
from blocktime.operators import sampling, verdicts
from blocktime.operators.balancing import ClassCounts, Undersampling, class_balance
from blocktime.operators.cleaning import STRICT, CleaningProfile
from blocktime.operators.curves import ScoreCurve
from blocktime.operators.features import FeatureSet
from blocktime.operators.joins import select_broadcast_entries
from blocktime.operators.sampling import TEST, TRAIN, UNUSED
from blocktime.session import run_concurrently, materialize
from blocktime.sources.literals import create_literal_df
from blocktime.sources.output import Output, log_preview


@dataclass(frozen=True)
class ExperimentConfig:
    """Feature, cleaning, sampling, class balancing and validation settings for an experiment."""

    feature_set: FeatureSet
    profile: CleaningProfile = STRICT
    sample: float = 1.0
    balance: Undersampling | None = None
    validation: ValidationStrategy | None = None

    def assign_roles(self, raw_flights: DataFrame) -> DataFrame:
        """Return cleaned flights with their features and a ``role`` (null outside the sample).

        The train/test split happens before undersampling, so test flights keep the original class
        distribution and never leak into training.
        """
        columns = ["flight_id", *self.feature_set.columns, "is_delayed"]
        role = when(sampling.is_sampled(self.sample), sampling.assign_split())
        flights = self.profile.clean(raw_flights, columns).withColumn("role", role)
        if self.balance is None:
            return flights
        is_train = col("role") == TRAIN
        is_excluded = is_train & ~self.balance.keeps(
            ClassCounts.of(flights.filter(is_train))
        )
        return flights.withColumn(
            "role", when(is_excluded, UNUSED).otherwise(col("role"))
        )


class TrialResult(NamedTuple):
    """The selected learner, its fitted model and the scored test examples."""

    learner: Learner
    model: DelayModel
    test_scores: DataFrame


class Experiment:
    """Trains and evaluates models on raw flights according to an ``ExperimentConfig``.

    The constructor aggregates the flights into weighted examples and reports the split sizes.
    Validation, training, testing and all metrics use those examples. Only ``all_flights`` rescans
    the flights, to attach per-flight scores.
    """

    def __init__(
        self, raw_flights: DataFrame, config: ExperimentConfig, output: Output
    ):
        self.design = config
        self.output = output
        flights = config.assign_roles(raw_flights)
        self.flights = flights.filter(col("role").isNotNull())
        self._examples = materialize(merge_examples(flights, self._example_columns()))
        self.class_balance = (
            class_balance(self._examples, FLIGHT_COUNT_COL).first().asDict()
        )
        self._report_sizes()

    def examples(self, *roles: str) -> DataFrame:
        """Return the aggregated examples for the given roles (train, test or both)."""
        return self._examples.filter(col("role").isin(*roles))

    def choose(self, candidates: Sequence[Learner]) -> Learner:
        """Validate the candidates and return the first one with the best mean AUC."""
        start_time = time.perf_counter()
        config = self.design
        validation_result = validate(
            self.examples(TRAIN), config.feature_set, candidates, config.validation
        )
        results = [
            {
                "params": dict(learner.params),
                "fold_auc": fold_aucs,
                "mean_auc": mean_area(fold_aucs),
            }
            for learner, fold_aucs in zip(candidates, validation_result.fold_areas)
        ]
        best_idx = max(
            range(len(candidates)), key=lambda i: results[i]["mean_auc"] or 0
        )
        self.output.report(
            validation=results,
            chosen_params=results[best_idx]["params"],
            tuning_seconds=time.perf_counter() - start_time,
        )
        return candidates[best_idx]

    def train(self, learner: Learner, class_weight: Column | None = None) -> DelayModel:
        """Fit a learner on the full training set."""
        start_time = time.perf_counter()
        model = self._training_set(class_weight).fit(learner)
        self.output.report(training_seconds=time.perf_counter() - start_time)
        return model

    def test(self, model: DelayModel, learner: Learner) -> DataFrame:
        """Write and return ``test_scores``, write ROC/PR curves, and report AUC and accuracy."""
        scored_df = model.score(self.examples(TEST).drop("fold"))
        test_scores = self.output.write(
            "test_scores", scored_df.withColumns(_prediction_columns(learner, "score"))
        )
        curve = ScoreCurve.exact(
            test_scores, flights_per_row=FLIGHT_COUNT_COL
        ).materialized()
        accuracy_df = verdicts.accuracy(test_scores, flights_per_row=FLIGHT_COUNT_COL)
        auc_df = curve.area().select("model_name", "auc")
        written_tables = self.output.write_all(
            test_metrics=accuracy_df.join(auc_df, "model_name", "left"),
            confusion_matrix=verdicts.confusion_matrix(
                test_scores, flights_per_row=FLIGHT_COUNT_COL
            ),
            roc_points=curve.roc_points(),
            precision_recall_points=curve.precision_recall_points(),
        )
        metrics = written_tables["test_metrics"].first()
        self.output.report(test_metrics=metrics.asDict() if metrics else None)
        return test_scores

    def run(self, *candidates: Learner) -> TrialResult:
        """Validate the candidates, then train and test the best one."""

        def train_and_test(learner: Learner) -> TrialResult:
            model = self.train(learner)
            return TrialResult(learner, model, self.test(model, learner))

        if len(candidates) > 1:
            return train_and_test(self.choose(candidates))
        # With one candidate there is nothing to select, so validate and train concurrently.
        steps = [
            partial(self.choose, candidates),
            partial(train_and_test, candidates[0]),
        ]
        return run_concurrently(self.output.spark, steps)[1]

    def compare(self, learners: Mapping[str, Learner]) -> dict[str, DelayModel]:
        """Train several learners with a shared encoder and write their metrics to ``comparison``.

        Also writes ``test_scores`` with a score column for each key of ``learners``. The learners
        run sequentially so that their training times are comparable.
        """
        training_set = self._training_set()
        scored_df = training_set.encoder.transform(self.examples(TEST).drop("fold"))
        models, timings = {}, []
        for score_col, learner in learners.items():
            start_time = time.perf_counter()
            models[score_col] = training_set.fit(learner)
            scored_df = models[score_col].score_encoded(scored_df, score_col)
            timings.append((learner.name, time.perf_counter() - start_time))
        test_scores = self.output.write(
            "test_scores", scored_df.drop("features", "is_known")
        )

        prediction_structs = [
            struct(
                [
                    value.alias(name)
                    for name, value in _prediction_columns(learner, score_col).items()
                ]
            )
            for score_col, learner in learners.items()
        ]
        predictions = test_scores.select(
            "is_delayed", FLIGHT_COUNT_COL, inline(array(prediction_structs))
        )
        comparison = (
            create_literal_df(
                self.output.spark, timings, "model_name string, seconds double"
            )
            .join(
                verdicts.auc_and_accuracy(
                    predictions, flights_per_row=FLIGHT_COUNT_COL
                ),
                "model_name",
                "left",
            )
            .select("model_name", "auc", "accuracy", "seconds")
        )
        log_preview("comparison", self.output.write("comparison", comparison))
        return models

    def all_flights(self, **models: DelayModel) -> DataFrame:
        """Return every sampled flight with its role and, for test flights, one score per model.

        The models must share an encoder. Frequent feature combinations are scored once and
        broadcast-joined to the flights. Test flights whose combination does not fit in the
        broadcast are scored row by row. Only those are encoded, and no flights are shuffled.
        """
        feature_cols = self.design.feature_set.columns
        is_test = col("role") == TEST
        output_cols = ["flight_id", "role", "is_delayed", *models]
        counts = (
            self.examples(TEST)
            .groupBy(*feature_cols)
            .agg(F.sum(FLIGHT_COUNT_COL).alias(FLIGHT_COUNT_COL))
        )
        frequent_df, is_complete = select_broadcast_entries(
            materialize(counts), FLIGHT_COUNT_COL, len(models)
        )
        # Use a struct as the join key, since its fields are compared null-safely.
        join_key = struct(*feature_cols).alias("combination")
        score_lookup = materialize(
            _with_scores(frequent_df, models).select(
                join_key, FLIGHT_COUNT_COL, *models
            )
        )
        flights = self.flights.withColumn("combination", when(is_test, join_key))
        flights = flights.join(broadcast(score_lookup), "combination", "left")
        if is_complete:
            return flights.select(*output_cols)
        is_unmatched = is_test & col(FLIGHT_COUNT_COL).isNull()
        unmatched_df = _with_scores(
            flights.filter(is_unmatched).select(*self.flights.columns), models
        )
        return (
            flights.filter(~is_unmatched)
            .select(*output_cols)
            .union(unmatched_df.select(*output_cols))
        )

    def all_verdicts(self, trial: TrialResult) -> DataFrame:
        """Return ``all_flights`` with the ``score`` and ``prediction`` of the trial's model."""
        prediction = _prediction_columns(trial.learner, "score")["prediction"]
        return self.all_flights(score=trial.model).withColumn("prediction", prediction)

    def _example_columns(self) -> list[Column | str]:
        """Return grouping columns. Rows outside train/test are only counted, with null features."""
        columns = [
            expr(f"IF(role IN ('{TRAIN}', '{TEST}'), {name}, NULL) AS {name}")
            for name in self.design.feature_set.columns
        ]
        if self.design.validation:
            fold = when(col("role") == TRAIN, self.design.validation.fold())
            columns.append(fold.alias("fold"))
        return [*columns, "role"]

    def _report_sizes(self) -> None:
        has_infinite_feature = self.design.feature_set.has_infinite_number().alias(
            "is_altered"
        )
        counts = merge_examples(
            self._examples, ["role", has_infinite_feature], FLIGHT_COUNT_COL
        ).collect()

        def count_flights(*roles: str, classes: Sequence[int] = (0, 1)) -> int:
            return sum(
                n for role, _, label, n in counts if role in roles and label in classes
            )

        self.output.report(
            clean_flights=self.class_balance["total_flights"],
            class_balance=self.class_balance,
            train_flights=count_flights(TRAIN, UNUSED),
            test_flights=count_flights(TEST),
            infinite_feature_flights=sum(
                row[FLIGHT_COUNT_COL] for row in counts if row.is_altered
            ),
        )
        if self.design.balance:
            balanced_counts = ClassCounts(
                count_flights(TRAIN, classes=[0]), count_flights(TRAIN, classes=[1])
            )
            self.output.report(
                balanced_flights=sum(balanced_counts),
                balanced_classes=balanced_counts._asdict(),
            )

    def _training_set(self, class_weight: Column | None = None) -> TrainingSet:
        feature_set = self.design.feature_set
        return TrainingSet.from_examples(
            self.examples(TRAIN), feature_set, class_weight
        )


def _with_scores(df: DataFrame, models: Mapping[str, DelayModel]) -> DataFrame:
    scored_df = next(iter(models.values())).encoder.transform(df)
    for score_col, model in models.items():
        scored_df = model.score_encoded(scored_df, score_col)
    return scored_df


def _prediction_columns(learner: Learner, score_col: str) -> dict[str, Column]:
    return {
        "model_name": lit(learner.name),
        "score": col(score_col),
        "prediction": (col(score_col) > learner.undecided_score).cast("int"),
    }
