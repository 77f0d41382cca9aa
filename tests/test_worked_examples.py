"""Tests with small inputs and hand-calculated expected results."""

from datetime import date, datetime
from math import nan, sqrt

import pytest

from blocktime.catalog import discover_jobs
from blocktime.operators import delay_rates, traffic, verdicts
from blocktime.operators.cleaning import STRICT
from blocktime.operators.curves import ScoreCurve
from blocktime.operators.delay_rates import ReportSpec
from blocktime.sources.literals import create_literal_df
from tests.helpers import VALID_RECORD, make_flights_df, make_flight_rows, write_table

DELAYED = {"arr_delay": 60.0}


@pytest.fixture
def scored(spark):
    rows = [
        ("model", 1, 0.9),
        ("model", 1, 0.55),
        ("model", 0, 0.55),
        ("model", 0, 0.2),
    ]
    return create_literal_df(
        spark, rows, "model_name string, is_delayed int, score double"
    )


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes the given input tables and runs a job on them."""

    def run_job(job_name: str, **tables: list[dict]):
        for table_name, rows in tables.items():
            write_table(tmp_path, table_name, rows)
        return discover_jobs()[job_name](spark, str(tmp_path))

    return run_job


def make_prediction_rows(*entries: tuple[str, int, float, float]) -> list[dict]:
    """Build prediction log rows from (model_name, flight_id, arr_delay, score) tuples."""
    return [
        {
            **{
                "prediction_id": i,
                "model_name": model,
                "flight_id": flight_id,
                "arr_delay": delay,
            },
            **{
                "margin": score,
                "probability": [1 - score, score],
                "prediction": score // 0.5,
            },
            "scored_at": datetime(2024, 1, 1),
        }
        for i, (model, flight_id, delay, score) in enumerate(entries)
    ]


def make_update_message(update_id: int, flight_id: int, day: int, **overrides) -> dict:
    metadata = {
        "update_id": update_id,
        "flight_id": flight_id,
        "issued_at": datetime(2023, 3, day),
    }
    return {**metadata, **VALID_RECORD, **overrides}


def test_same_day_pair_count_is_sum_of_squared_daily_counts(spark):
    flights_df = make_flights_df(
        spark, [{}, {}, {}, {"fl_date": date(2023, 1, 2)}, {"fl_date": None}]
    )
    assert traffic.count_same_day_pairs(flights_df).collect() == [("AAA", 4, 2, 9 + 1)]


def test_congestion_window_uses_minutes_since_midnight(spark):
    departures = [
        {"crs_dep_time": 950, **DELAYED},
        {"crs_dep_time": 1020},
        {"crs_dep_time": 1051},
    ]
    columns = ["origin", "fl_date", "dep_minute", "is_delayed"]
    rates_df = delay_rates.rate_by_congestion(
        STRICT.clean(make_flights_df(spark, departures), columns)
    )
    assert sorted(rates_df.collect()) == [(0, 1, 0.0), (1, 2, 0.5)]


def test_ranking_requires_more_than_min_flights_and_breaks_ties_by_name(spark):
    delayed_flights = [{"dest": dest, **DELAYED} for dest in "ZZYYX"]
    cleaned_df = STRICT.clean(
        make_flights_df(spark, [*delayed_flights, {"dest": "W"}, {"dest": "W"}])
    )
    report_spec = ReportSpec("dest", {"dest": None}, ranked=True, top=2, min_flights=1)
    assert report_spec.of(cleaned_df).collect() == [("Y", 1, 2, 1.0), ("Z", 2, 2, 1.0)]


def test_roc_auc_gives_half_credit_to_tied_scores(scored):
    curve = ScoreCurve.exact(scored)
    roc_points_df = curve.roc_points().sort("point_no").select("fpr", "tpr")
    assert roc_points_df.collect() == [(0, 0), (0, 0.5), (0.5, 1), (1, 1)]
    assert curve.area().first().auc == 3.5 / 4


def test_selects_lowest_threshold_on_tie(scored):
    assert ScoreCurve.exact(scored).best_balanced_threshold().first().threshold == 0.55
    best_row = verdicts.select_best_threshold(verdicts.threshold_sweep(scored)).first()
    assert (best_row.best_threshold_pct, best_row.best_accuracy) == (25, 0.75)


def test_score_equal_to_threshold_is_predicted_positive(scored):
    predicted_positives_df = verdicts.threshold_sweep(scored).selectExpr(
        "threshold_pct", "true_positives + false_positives"
    )
    assert dict(
        predicted_positives_df.filter("threshold_pct IN (55, 60)").collect()
    ) == {55: 3, 60: 1}


def test_calibration_bins_include_lower_bound(run):
    predictions = make_prediction_rows(
        ("m", 1, 60, 0.5), ("m", 2, 0, 0.5625), ("m", 3, 0, 0.0625), ("m", 4, 60, 1.0)
    )
    assert sorted(
        run("calibration_by_model", model_predictions=predictions).collect()
    ) == [
        ("m", 0, 1, 0.0625, 0.0),
        ("m", 50, 2, 0.53125, 0.5),
        ("m", 90, 1, 1.0, 1.0),
    ]


def test_low_volume_route_is_unranked_but_included_in_airline_rate(run):
    flights = [{"dest": "X", **DELAYED}] * 50 + [{"dest": "Y"}] * 90
    flights += [{"dest": "Z", **DELAYED}] * 15 + [{"dest": "Z"}] * 45
    assert sorted(
        run("worst_routes_per_airline", flights=make_flight_rows(flights)).collect()
    ) == [
        ("Alder Air", "AAA -> Y", 2, 90, 0.0, 65 / 200),
        ("Alder Air", "AAA -> Z", 1, 60, 0.25, 65 / 200),
    ]


def test_metrics_by_airline_groups_unmatched_predictions_under_null_airline(run):
    predictions = make_prediction_rows(
        ("m", 0, 60, 0.4), ("m", 1, 0, 0.3), ("m", 2, 0, 0.6), ("m", 99, 60, 0.9)
    )
    metrics_df = run(
        "metrics_by_airline",
        flights=make_flight_rows([{}] * 3),
        model_predictions=predictions,
    )
    assert metrics_df.sort("airline").collect() == [
        ("m", None, 1, 1, 1.0, None),
        ("m", "Alder Air", 3, 1, 1 / 3, 0.5),
    ]


def test_column_profile_distinguishes_null_nan_and_empty_string(run):
    overrides = [
        {"arr_delay": None, "dest": ""},
        {"arr_delay": nan},
        {"arr_delay": -3.0},
        {},
        {},
    ]
    rows = run("column_profile", flights=make_flight_rows(overrides)).collect()
    profile = {row.column_name: row[1:] for row in rows}
    assert profile["arr_delay"] == ("double", 5, 1, 1, 0, 2, -3.0, 5.0)
    assert profile["dest"] == ("string", 5, 0, 0, 1, 2, None, None)


def test_single_incompatible_value_widens_inferred_type(run):
    # Synthetic CSV input file.
    csv_lines = [
        "a,b,c,d,e",
        "1,1,1,2023-02-28,2023-02-28",
        ",3000000000,0.5,2023-02-30,",
    ]
    line_rows = [
        {"line_id": line_no, "file_name": "f", "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(csv_lines, 1)
    ]
    inferred_columns = sorted(
        run("infer_csv_schema", flight_csv_lines=line_rows).collect()
    )
    assert [row[2:] for row in inferred_columns] == [
        ("a", "int", 1, 1),
        ("b", "bigint", 2, 0),
        ("c", "double", 2, 0),
        ("d", "string", 2, 0),
        ("e", "date", 1, 1),
    ]


def test_delay_by_season_and_time_includes_all_grouping_sets(run):
    # Both flights depart on a Sunday (day of week 1) at noon (time bin 2).
    flights = make_flight_rows([DELAYED, {"fl_date": date(2023, 2, 5)}])
    cube_rows = run("delay_by_season_and_time", flights=flights).collect()
    assert {row[:3]: row[3:] for row in cube_rows} == {
        (month, day_of_week, time_bin): count_and_rate
        for month, count_and_rate in [(1, (1, 1.0)), (2, (1, 0.0)), (-1, (2, 0.5))]
        for day_of_week in (1, -1)
        for time_bin in (2, -1)
    }


def test_validation_funnel_drops_flight_at_first_failed_rule(run):
    flights = make_flight_rows(
        [{}, {"cancelled": 1.0, "dest": "AAA"}, {"dest": "AAA"}, {"distance": 5.0}]
    )
    failed_rules_df = run("validation_funnel", flights=flights).filter(
        "failing_rows > 0"
    )
    assert [row[1:] for row in sorted(failed_rules_df.collect())] == [
        ("not_cancelled", 1, 1, 3),
        ("distance", 1, 1, 2),
        ("speed", 1, 0, 2),
        ("endpoints", 2, 1, 1),
    ]


def test_upsert_replaces_entire_record_with_latest_update(run):
    updates = [
        make_update_message(9, 0, 1, dest="OLD"),
        make_update_message(3, 0, 2, dest="TIE"),
    ]
    updates += [
        make_update_message(4, 0, 2, dest=None),
        make_update_message(5, 7, 1, dest="NEW"),
    ]
    merged_df = run(
        "merge_flight_updates",
        flights=make_flight_rows([{}, {}]),
        flight_updates=updates,
    )
    assert sorted(
        merged_df.select("flight_id", "outcome", "update_id", "dest").collect()
    ) == [
        (0, "updated", 4, None),
        (1, "kept", None, "BBB"),
        (7, "inserted", 5, "NEW"),
    ]


def test_date_update_moves_flight_to_another_month(run):
    updates = [
        make_update_message(1, 0, 1, fl_date=date(2023, 2, 1), **DELAYED),
        make_update_message(2, 1, 1, cancelled=1.0),
    ]
    flights = make_flight_rows([DELAYED, DELAYED, {}])
    rates_df = run(
        "refresh_monthly_delay_rates", flights=flights, flight_updates=updates
    )
    assert [row[1:] for row in sorted(rates_df.collect())] == [
        (date(2023, 1, 1), 3, 2, 1, 0, 0.0),
        (date(2023, 2, 1), 0, 0, 1, 1, 1.0),
    ]


def test_mix_and_rate_effects_sum_to_year_over_year_change(run):
    previous_year_flights = [DELAYED, {}, {"origin": "GONE"}, {"origin": "GONE"}]
    current_year_flights = [
        {**overrides, "fl_date": date(2024, 1, 1)}
        for overrides in [DELAYED] * 3 + [{"origin": "NEW"}]
    ]
    flights = make_flight_rows(
        [*previous_year_flights, *current_year_flights, {"fl_date": date(2026, 1, 1)}]
    )
    changes_df = (
        run("yearly_delay_change", flights=flights)
        .filter("report = 'origin'")
        .drop("report")
    )
    assert changes_df.collect() == [
        (2024, "AAA", 1, 2, 3, 0.5, 1.0, 0.25 * 0.75, 0.5 * 0.625),
        (2024, "NEW", 2, 0, 1, None, 0.0, 0.0, 0.0),
        (2024, "GONE", 3, 2, 0, 0.0, None, 0.0, 0.0),
    ]


def test_history_features_use_28_day_lookback_excluding_current_day(run):
    overrides = [
        DELAYED,
        {},
        {"fl_date": date(2023, 1, 29)},
        {"fl_date": date(2023, 1, 30), "dest": "X"},
    ]
    history_df = run(
        "delay_history_features", flights=make_flight_rows(overrides)
    ).sort("flight_id")
    assert history_df.select(
        "origin_flights", "origin_delay_rate", "route_flights"
    ).collect() == [
        (0, None, 0),
        (0, None, 0),
        (2, 0.5, 2),
        (1, 0.0, 0),
    ]


def test_measures_drift_in_categorical_and_numeric_features(run):
    historical_flights = make_flight_rows(
        [{"crs_dep_time": hour * 100} for hour in (6, 8, 10, 12)]
    )
    upcoming_flights = make_flight_rows(
        [{"crs_dep_time": 1100, "origin": "NEW"}, {}, {"distance": 1.0}]
    )
    drift_df = run(
        "timetable_drift", flights=historical_flights, upcoming_flights=upcoming_flights
    )
    assert sorted(drift_df.filter("drift > 0").drop("month_start").collect()) == [
        ("dep_hour", 2, 0.75),
        ("origin", 2, 0.5),
        ("route", 2, 0.5),
    ]


def test_paired_comparison_uses_only_flights_scored_by_both_models(run):
    delays = [60, 60, 0, 0]
    predictions = [
        ("a", flight_id, delays[flight_id], score)
        for flight_id, score in enumerate([0.9, 0.8, 0.2, 0.1])
    ]
    predictions += [("a", 4, 0, 0.99), ("b", 0, 60, 0.0)]
    predictions += [
        ("b", flight_id, delays[flight_id], score)
        for flight_id, score in enumerate([0.9, 0.3, 0.5, 0.1])
    ]
    # In each class, the models' DeLong placement values differ by 0 and 0.5 (sample variance 0.125).
    assert run(
        "paired_model_comparison", model_predictions=make_prediction_rows(*predictions)
    ).collect() == [("a", "b", 2, 2, 1.0, 0.75, sqrt(0.125 / 2 + 0.125 / 2))]
