"""End-to-end tests for the modelling jobs, evaluated on held-out flights."""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pytest

from blocktime.catalog import discover_jobs
from blocktime.operators.categories import NAMES, NAMES_AND_ROUTE
from blocktime.operators.sampling import assign_split
from blocktime.plans import samples
from blocktime.sources.datasets import read_flights
from blocktime.sources.output import Output
from tests.helpers import (
    run_reference_sql,
    has_known_categories,
    is_plausible,
    pairwise_auc,
    run_selected_jobs,
)

pytestmark = pytest.mark.training

MIN_AUC = 0.55
MODEL_SCORE_COLUMNS = {
    "random_forest": "forest_score",
    "boosted_trees": "boosted_score",
    "linear_svc": "svc_margin",
}


class Case(NamedTuple):
    """A job's cleaning query, categorical columns and on-time to delayed training ratio."""

    cleaning: str = "clean_strict"
    categories: tuple[str, ...] = NAMES
    on_time_ratio: int | None = None


CASES = {
    "compare_models_baseline": Case("clean_baseline"),
    "compare_models_balanced": Case("clean_lenient", on_time_ratio=1),
    "tuned_boosting_seasonal": Case("clean_seasonal", NAMES_AND_ROUTE, on_time_ratio=1),
    "factor_machine_cross_validated": Case(categories=NAMES_AND_ROUTE),
    "factor_machine_capped": Case(categories=NAMES_AND_ROUTE, on_time_ratio=1),
    "boosting_balanced": Case(on_time_ratio=1),
    "boosting_capped": Case(on_time_ratio=2),
    "boosting_threshold_search": Case(on_time_ratio=2),
    "boosting_threshold_applied": Case(on_time_ratio=2),
    "boosting_class_weighted": Case(),
}


def parametrize_jobs(*job_names: str):
    return pytest.mark.parametrize("job", job_names)


@pytest.fixture(scope="module")
def runs(spark, medium_source, request):
    def run_job(job: str) -> tuple[pd.DataFrame, Output]:
        output = Output(spark)
        return (
            discover_jobs()[job](spark, medium_source, output.folder).toPandas(),
            output,
        )

    return run_selected_jobs(request, run_job)


@pytest.fixture
def result(runs, job) -> pd.DataFrame:
    return runs[job].result()[0]


@pytest.fixture
def out(runs, job) -> Output:
    return runs[job].result()[1]


@pytest.fixture
def clean(medium_source, job) -> pd.DataFrame:
    return run_reference_sql(CASES.get(job, Case()).cleaning, medium_source).query(
        "0 <= dep_hour <= 25"
    )


@pytest.fixture
def rows(result, clean) -> pd.DataFrame:
    """Return the job's result joined with the flight features."""
    joined = result.merge(clean, on=["flight_id", "is_delayed"], validate="1:1")
    assert len(joined) == len(result)
    return joined


@parametrize_jobs(*CASES)
def test_train_test_split_precedes_class_balancing(
    spark, medium_source, job, rows, clean, out
):
    assert len(rows) == len(clean) == out.figures()["clean_flights"]
    held_out = (
        read_flights(spark, medium_source).where(assign_split() == "test").toPandas()
    )
    assert ((rows.role == "test") == rows.flight_id.isin(held_out.flight_id)).all()
    split = rows.merge(
        samples.split_train_test(spark, medium_source).toPandas(), on="flight_id"
    )
    assert ((split.role_x == "test") == (split.role_y == "test")).all()
    train_labels, unused_labels = (
        rows.is_delayed[rows.role == role] for role in ("train", "unused")
    )
    if ratio := CASES[job].on_time_ratio:
        assert (
            not unused_labels.any()
            and len(train_labels) == out.figures()["balanced_flights"]
        )
        assert is_plausible(
            len(train_labels) - train_labels.sum(), ratio * train_labels.sum()
        )
    else:
        assert unused_labels.empty


@parametrize_jobs(*CASES, "boosting_on_tenth")
def test_only_test_flights_with_known_categories_are_scored(job, rows):
    categorical_cols = CASES.get(job, Case()).categories
    is_known = has_known_categories(rows, rows[rows.role == "train"], categorical_cols)
    for column in rows.columns.intersection(["score", *MODEL_SCORE_COLUMNS.values()]):
        assert (rows[column].notna() == (is_known & (rows.role == "test"))).all()


@parametrize_jobs(*CASES)
def test_identical_features_produce_identical_scores(rows):
    numeric_cols = [
        "dep_hour",
        "distance",
        "crs_elapsed_time",
        "month_num",
        "day_of_week",
    ]
    by_features = rows.groupby([*NAMES, *rows.columns.intersection(numeric_cols)])
    for column in rows.columns.intersection(["score", *MODEL_SCORE_COLUMNS.values()]):
        assert by_features[column].nunique().max() == 1


@parametrize_jobs(
    *[job for job in CASES if not job.startswith("compare")], "boosting_on_tenth"
)
def test_aggregated_example_metrics_match_row_level_metrics(rows, out):
    scored = rows.dropna(subset="score")
    metrics = out.figures()["test_metrics"]
    predictions = (scored.score > 0.5).astype(int)
    assert (scored.get("prediction", predictions) == predictions).all()
    assert metrics["auc"] == pytest.approx(
        pairwise_auc(scored.is_delayed, scored.score)
    )
    correct_count = (predictions == scored.is_delayed).sum()
    assert metrics["accuracy_total"] == pytest.approx(
        correct_count / (rows.role == "test").sum()
    )
    for _, label, predicted, flight_count in out.read("confusion_matrix").collect():
        assert (
            flight_count
            == ((scored.is_delayed == label) & (predictions == predicted)).sum()
        )
    for curve in ("roc_points", "precision_recall_points"):
        assert out.read(curve).count() == scored.score.nunique() + 1


@parametrize_jobs(*[job for job in CASES if not job.startswith("compare")])
def test_holdout_auc_is_better_than_chance(out):
    assert out.figures()["test_metrics"]["auc"] > MIN_AUC


@parametrize_jobs("compare_models_baseline", "compare_models_balanced")
def test_model_comparison(job, rows, out):
    scored = rows.dropna(subset="svc_margin")
    comparison = out.read("comparison").collect()
    assert {row.model_name for row in comparison} == set(MODEL_SCORE_COLUMNS)
    for model_name, auc, accuracy, seconds in comparison:
        scores = scored[MODEL_SCORE_COLUMNS[model_name]]
        predictions = scores > (0 if model_name == "linear_svc" else 0.5)
        assert auc == pytest.approx(pairwise_auc(scored.is_delayed, scores))
        assert (
            accuracy == pytest.approx((predictions == scored.is_delayed).mean())
            and seconds > 0
        )
        # With imbalanced classes, predicting every flight as on time minimises the hinge loss.
        assert auc > MIN_AUC or (job, model_name) == (
            "compare_models_baseline",
            "linear_svc",
        )


@pytest.mark.parametrize(
    ("job", "folds"),
    [("boosting_balanced", 2), ("boosting_capped", 2), ("factor_machine_capped", 3)],
)
def test_cross_validation_reports_auc_per_fold(out, folds):
    [validation] = out.figures()["validation"]
    assert len(validation["fold_auc"]) == folds and min(validation["fold_auc"]) > 0.5


@pytest.mark.parametrize(
    ("job", "column", "candidates"),
    [
        ("tuned_boosting_seasonal", "best_depth", [5, 8]),
        ("factor_machine_cross_validated", "best_step", [0.01, 0.1]),
    ],
)
def test_tuning_selects_candidate_with_highest_validation_auc(
    result, out, column, candidates
):
    mean_aucs = [candidate["mean_auc"] for candidate in out.figures()["validation"]]
    assert set(result[column]) == {candidates[np.argmax(mean_aucs)]}


def find_best_threshold(df: pd.DataFrame, threshold_pcts: range) -> int:
    scored = df.dropna(subset="score")
    return max(
        threshold_pcts,
        key=lambda pct: ((scored.score >= pct / 100) == scored.is_delayed).sum(),
    )


@parametrize_jobs("boosting_threshold_search")
def test_threshold_search(rows, out):
    assert set(rows.best_threshold_pct) == {find_best_threshold(rows, range(10, 95, 5))}
    assert out.read("threshold_sweep").count() == 17


@parametrize_jobs("boosting_threshold_applied")
def test_applied_thresholds(rows, out):
    best_pct = find_best_threshold(rows, range(10, 100, 5))
    assert set(rows.best_threshold_pct) == {best_pct}
    for predictions, threshold in [
        (rows.best_prediction, best_pct / 100),
        (rows.final_prediction, 0.55),
    ]:
        assert predictions.equals(
            (rows.score >= threshold).astype(float).where(rows.score.notna())
        )
    correct_count = (rows.final_prediction == rows.is_delayed).sum()
    assert out.read("final_accuracy").first().correct_rows == correct_count


@parametrize_jobs("boosting_class_weighted")
def test_class_weights_increase_mean_score(rows):
    class_size = rows.groupby("is_delayed").flight_id.transform("size")
    assert np.allclose(rows.class_weight, np.sqrt(len(rows) / (2 * class_size)))
    scored = rows.dropna(subset="score")
    assert scored.score.mean() > scored.is_delayed.mean() + 0.05


@parametrize_jobs("boosting_on_tenth")
def test_trial_run_uses_ten_percent_sample(rows, clean, out):
    assert out.figures()["clean_flights"] == len(clean)
    assert is_plausible(len(rows), len(clean) / 10)
    assert is_plausible((rows.role == "test").sum(), len(rows) / 5)


@parametrize_jobs("cross_validation_scores")
def test_every_flight_gets_an_out_of_fold_score(rows, clean, out):
    assert len(rows) == len(clean)
    for fold, auc in enumerate(out.figures()["fold_auc"]):
        held_out = rows[rows.fold == fold]
        train = rows[rows.fold != fold]
        assert is_plausible(len(held_out), len(rows) / 2)
        assert (
            held_out.score.notna() == has_known_categories(held_out, train, NAMES)
        ).all()
        scored = held_out.dropna(subset="score")
        assert (
            MIN_AUC
            < auc
            == pytest.approx(pairwise_auc(scored.is_delayed, scored.score))
        )


@parametrize_jobs("backtest_by_quarter")
def test_expanding_window_backtest_is_better_than_chance(rows, clean, out):
    scored = rows[rows.status == "scored"]
    assert len(rows) == len(clean) and rows.score.count() == len(scored)
    assert pairwise_auc(scored.is_delayed, scored.score) > MIN_AUC
    assert out.read("quarters").toPandas().training_flights.is_monotonic_increasing


@parametrize_jobs("feature_importance")
def test_airline_origin_and_hour_rank_above_distance_and_duration(result):
    importance = result.set_index("feature").importance
    min_importance = importance[["airline", "origin", "dep_hour"]].min()
    assert min_importance > max(0.01, *importance[["distance", "crs_elapsed_time"]])


@parametrize_jobs("boosting_round_curve")
def test_training_loss_decreases_with_each_boosting_round(result):
    curve = result.sort_values("boosting_round")
    assert list(curve.boosting_round) == list(range(1, 21))
    assert (
        curve.train_log_loss.is_monotonic_decreasing
        and (curve.test_auc > MIN_AUC).all()
    )


@parametrize_jobs("score_upcoming_flights")
def test_timetable_scores_reflect_historical_delay_rates(medium_source, result, clean):
    timetable = pd.read_parquet(f"{medium_source}/upcoming_flights.parquet")
    scored = (
        result.dropna()
        .merge(timetable)
        .merge(run_reference_sql("delay_by_airline", medium_source))
    )
    assert abs(scored.score.mean() - clean.is_delayed.mean()) < 0.06
    assert scored.score.corr(scored.delay_rate) > 0
