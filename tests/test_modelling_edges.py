"""Tests for the modelling jobs on missing, incomplete or single-class input."""

import logging

import pandas as pd
import pytest

from blocktime.catalog import discover_jobs
from blocktime.plans import modelling
from tests.helpers import VALID_RECORD, make_flight_rows, run_selected_jobs, write_table

pytestmark = pytest.mark.training


def test_baseline_comparison_falls_back_to_demo_data(spark, tmp_path, caplog):
    with caplog.at_level(logging.WARNING, logger="blocktime"):
        result = modelling.compare_models_baseline(spark, str(tmp_path)).toPandas()
    assert "demonstration rows" in caplog.text and len(result) == 500


def test_comparison_accepts_csv_without_date_and_arrival_time(spark, tmp_path):
    # Synthetic CSV input with one airline, one route and no delayed flights.
    records = pd.DataFrame([VALID_RECORD] * 40).drop(
        columns=["fl_date", "crs_arr_time"]
    )
    records.to_csv(tmp_path / "flights.csv", index=False)
    result = modelling.compare_models_baseline(spark, str(tmp_path)).toPandas()
    assert (
        len(result) == 40 and (result.boosted_score[result.role == "test"] < 0.5).all()
    )


@pytest.fixture(scope="module")
def on_punctual_flights(spark, tmp_path_factory, request):
    source = tmp_path_factory.mktemp("punctual")
    write_table(source, "flights", make_flight_rows([{}] * 30))
    return run_selected_jobs(
        request, lambda job: discover_jobs()[job](spark, str(source)).toPandas()
    )


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        ("compare_models_balanced", 30),
        ("tuned_boosting_seasonal", 30),
        ("factor_machine_capped", 30),
        ("boosting_threshold_applied", 30),
        ("linear_svc_weights", 0),
        ("backtest_by_quarter", 30),
        ("feature_importance", 0),
    ],
)
def test_jobs_produce_no_scores_without_delayed_flights(on_punctual_flights, job, rows):
    result = on_punctual_flights[job].result()
    assert len(result) == rows and result.filter(regex="score|margin").isna().all(
        axis=None
    )


@pytest.fixture(scope="module")
def on_empty_tables(spark, empty_source, request):
    return run_selected_jobs(
        request, lambda job: discover_jobs()[job](spark, empty_source).collect()
    )


@pytest.mark.parametrize(
    "job",
    [
        "factor_machine_cross_validated",
        "boosting_class_weighted",
        "boosting_round_curve",
        "cross_validation_scores",
        "score_upcoming_flights",
        "backtest_by_quarter",
        "feature_importance",
    ],
)
def test_empty_input_returns_empty_result(on_empty_tables, job):
    assert on_empty_tables[job].result() == []
