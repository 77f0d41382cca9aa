import numpy as np
import pandas as pd
import pytest

from blocktime.operators import ordering
from blocktime.operators.recalibration import (
    apply_calibration_maps,
    fit_calibration_maps,
)
from blocktime.plans.evaluation import recalibrate_scores
from blocktime.sources.literals import create_literal_df
from tests.helpers import run_reference_sql

SCORES_SCHEMA = "model_name string, score double, is_delayed int"


def brute_force_isotonic_fit(df: pd.DataFrame) -> pd.Series:
    """Compute the isotonic regression fit using the max-min formula over interval means."""
    counts = df.groupby("score").is_delayed.agg(["sum", "size"])
    fitted = np.zeros(len(counts))
    for start in range(len(counts)):
        sums, sizes = counts.to_numpy()[start:].cumsum(axis=0).T
        fitted[start:] = np.maximum(
            fitted[start:], np.minimum.accumulate((sums / sizes)[::-1])[::-1]
        )
    return df.score.map(dict(zip(counts.index, fitted)))


@pytest.mark.parametrize("source", ["awkward_source", "medium_source", "empty_source"])
def test_calibrated_scores_match_isotonic_regression(
    spark, monkeypatch, request, out, source
):
    monkeypatch.setattr(ordering, "MIN_ROWS_PER_RANGE", 50)
    source_dir = request.getfixturevalue(source)
    result = recalibrate_scores(spark, source_dir, out.folder).toPandas()
    assert (
        len(result)
        == run_reference_sql("calibration_by_model", source_dir).scored_rows.sum()
    )
    errors = out.read("squared_errors").toPandas().set_index("model_name")
    for model_name, group in result.groupby("model_name"):
        assert list(group.calibrated_score) == list(brute_force_isotonic_fit(group))
        calibrated_mse = np.square(group.calibrated_score - group.is_delayed).mean()
        assert (
            errors.error_before[model_name]
            >= errors.error_after[model_name]
            == pytest.approx(calibrated_mse)
        )


def test_calibration_map_applies_to_new_scores(spark):
    train_rows = [("m", 0.2, 0), ("m", 0.4, 1), ("m", 0.6, 0), ("m", 0.8, 1)]
    maps_df = fit_calibration_maps(create_literal_df(spark, train_rows, SCORES_SCHEMA))
    assert sorted(maps_df.collect()) == [
        ("m", 0.2, 0.0),
        ("m", 0.4, 0.5),
        ("m", 0.8, 1.0),
    ]
    new_rows = [("m", score, None) for score in (-1.0, 0.4, 0.79, 2.0, None)] + [
        ("other", 0.5, None)
    ]
    calibrated = apply_calibration_maps(
        create_literal_df(spark, new_rows, SCORES_SCHEMA), maps_df
    ).collect()
    assert [row.calibrated_score for row in calibrated] == [
        0.0,
        0.5,
        0.5,
        1.0,
        None,
        None,
    ]
