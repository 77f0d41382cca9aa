"""Test the training data and hyperparameters of each modelling job, with fitting stubbed out."""

import pytest

from blocktime.catalog import discover_jobs
from blocktime.models.learners import Learner
from blocktime.models.training import DelayModel, TrainingSet
from blocktime.operators import features
from blocktime.operators.cleaning import SEASONAL_BINNED
from blocktime.sources.datasets import read_flights
from tests.helpers import is_plausible

HYPERPARAMETERS = ("maxIter", "numTrees", "maxDepth", "factorSize", "stepSize")


def gbt_params(max_iter: int, depth: int = 5) -> dict:
    return {"maxIter": max_iter, "maxDepth": depth, "stepSize": 0.1}


def fm_params(max_iter: int, step_size: float) -> dict:
    return {"maxIter": max_iter, "factorSize": 4, "stepSize": step_size}


# Expected (on-time, delayed) training row counts for the crowded_source fixture.
ALL, EVEN = (360_000, 120_000), (120_000, 120_000)
CAPPED_EVEN = (100_000, 100_000)
CAPPED_DOUBLE = (200_000, 100_000)

RECIPES = {
    "compare_models_baseline": (
        ALL,
        {"numTrees": 20, "maxDepth": 5},
        gbt_params(10),
        {"maxIter": 10},
    ),
    "compare_models_balanced": (
        EVEN,
        {"numTrees": 50, "maxDepth": 10},
        gbt_params(20),
        {"maxIter": 10},
    ),
    "tuned_boosting_seasonal": (EVEN, gbt_params(20), gbt_params(20, depth=8)),
    "factor_machine_cross_validated": (ALL, fm_params(100, 0.01), fm_params(100, 0.1)),
    "factor_machine_capped": (CAPPED_EVEN, fm_params(20, 0.05)),
    "boosting_on_tenth": ((36_000, 12_000), gbt_params(20)),
    "boosting_balanced": (EVEN, gbt_params(20)),
    "boosting_capped": (CAPPED_DOUBLE, gbt_params(20)),
    "boosting_threshold_search": (CAPPED_DOUBLE, gbt_params(20)),
    "boosting_threshold_applied": (CAPPED_DOUBLE, gbt_params(10)),
}


@pytest.fixture
def fits(monkeypatch) -> list[tuple[TrainingSet, Learner]]:
    """Stub TrainingSet.fit to record its calls and return a model with no classifier."""
    fit_calls = []

    def record_fit(training: TrainingSet, learner: Learner) -> DelayModel:
        fit_calls.append((training, learner))
        return DelayModel(training.encoder, None)

    monkeypatch.setattr(TrainingSet, "fit", record_fit)
    return fit_calls


@pytest.mark.parametrize("job", RECIPES)
def test_job_uses_expected_class_sizes_and_hyperparameters(
    spark, crowded_source, fits, job
):
    expected_sizes, *expected_params = RECIPES[job]
    discover_jobs()[job](spark, crowded_source)
    actual_sizes, actual_params = [], []
    for training, learner in fits:
        class_weights = sorted(
            training.vectors.groupBy("label").sum("weight").collect()
        )
        actual_sizes.append([weight for _, weight in class_weights])
        estimator = learner.build(training.encoder)
        param_names = filter(estimator.hasParam, HYPERPARAMETERS)
        actual_params.append(
            {name: estimator.getOrDefault(name) for name in param_names}
        )
        assert not estimator.hasParam("seed") or estimator.getSeed() == 42
    assert all(map(is_plausible, max(actual_sizes), expected_sizes))
    assert all(p in expected_params for p in actual_params) and all(
        p in actual_params for p in expected_params
    )


def test_seasonal_boosting_trains_on_seasonal_features(spark, small_source, fits):
    split_df = discover_jobs()["tuned_boosting_seasonal"](spark, small_source)
    columns = ["flight_id", *features.SEASONAL_FEATURES.columns]
    clean_df = SEASONAL_BINNED.clean(read_flights(spark, small_source), columns)
    train_df = clean_df.join(split_df.filter("role = 'train'"), "flight_id")
    encoder = features.SEASONAL_FEATURES.fit(train_df)
    expected_df = encoder.transform(train_df).groupBy("features", "is_delayed").count()
    assert encoder.max_levels > 500
    assert set(fits[-1][0].vectors.collect()) == set(expected_df.collect())
