"""Estimate a learner's out-of-sample AUC using cross-validation or a hold-out split."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, posexplode, when

from blocktime.functions.draws import uniform
from blocktime.models.learners import Learner
from blocktime.models.training import FLIGHT_COUNT_COL, TrainingSet
from blocktime.operators import sampling
from blocktime.operators.curves import ScoreCurve
from blocktime.operators.features import FeatureSet
from blocktime.session import run_concurrently, materialize


@dataclass(frozen=True)
class CrossValidation:
    """K-fold cross-validation: assign each flight to one fold and hold out each fold in turn."""

    folds: int

    @property
    def held_out(self) -> Sequence[int]:
        return range(self.folds)

    def fold(self) -> Column:
        return sampling.fold(self.folds)


@dataclass(frozen=True)
class SampledHoldOut:
    """Use a ``sample`` fraction of the flights and hold out a ``share`` of that sample as fold 0."""

    sample: float = 0.2
    share: float = 0.2
    held_out = (0,)

    def fold(self) -> Column:
        fold_index = (uniform("hold-out") >= self.share).cast("int")
        return when(uniform("tuning sample") < self.sample, fold_index)


ValidationStrategy = CrossValidation | SampledHoldOut


class ValidationResult(NamedTuple):
    """Scored held-out examples and the exact AUC per learner and fold (None if a class is missing).

    Each example appears once per learner, with that learner's ``candidate`` index and ``score``.
    """

    scores: DataFrame
    fold_areas: list[list[float | None]]


def validate(
    examples_df: DataFrame,
    feature_set: FeatureSet,
    learners: Sequence[Learner],
    strategy: ValidationStrategy,
) -> ValidationResult:
    """Score each held-out ``fold`` with an encoder and models fitted only on the other folds."""
    spark = examples_df.sparkSession

    def score_fold(fold: int) -> DataFrame:
        training_set = TrainingSet.from_examples(
            examples_df.filter(f"fold <> {fold}"), feature_set
        )
        models = run_concurrently(
            spark, [partial(training_set.fit, learner) for learner in learners]
        )
        scored_df = training_set.encoder.transform(examples_df.filter(f"fold = {fold}"))
        score_cols = [f"score_{index}" for index in range(len(models))]
        for model, score_col in zip(models, score_cols):
            scored_df = model.score_encoded(scored_df, score_col)
        candidate_scores = posexplode(array(score_cols)).alias("candidate", "score")
        return scored_df.select(*examples_df.columns, candidate_scores)

    fold_dfs = run_concurrently(
        spark, [partial(score_fold, fold) for fold in strategy.held_out]
    )
    scores_df = materialize(reduce(DataFrame.unionByName, fold_dfs))
    curve = ScoreCurve.exact(
        scores_df, ["candidate", "fold"], flights_per_row=FLIGHT_COUNT_COL
    )
    auc_by_candidate_fold = {
        (row.candidate, row.fold): row.auc for row in curve.area().collect()
    }
    fold_aucs = [
        [auc_by_candidate_fold.get((candidate, fold)) for fold in strategy.held_out]
        for candidate in range(len(learners))
    ]
    return ValidationResult(scores_df, fold_aucs)


def mean_area(fold_aucs: Sequence[float | None]) -> float | None:
    """Return the mean AUC, ignoring folds where it is undefined."""
    valid_aucs = [auc for auc in fold_aucs if auc is not None]
    return fmean(valid_aucs) if valid_aucs else None
