from datetime import date
from math import nan

from blocktime.operators.cleaning import PROFILES, SEASONAL, STRICT
from blocktime.plans import analysis, validation
from blocktime.schema import FLIGHTS
from blocktime.sources.literals import conform_to_schema, demo_flights
from tests.helpers import (
    run_reference_sql,
    make_flights_df,
    make_flight_rows,
    write_table,
)

ALL_PROFILES = {"strict", "baseline", "lenient", "seasonal"}
NON_STRICT_PROFILES = ALL_PROFILES - {"strict"}

# Each case is (overrides to a valid flight, profiles that accept it, strict rules it fails).
EDGE_CASES = [
    ({}, ALL_PROFILES, []),
    ({"arr_delay": None}, ALL_PROFILES, []),
    ({"airline": " "}, ALL_PROFILES, []),
    ({"crs_elapsed_time": 0.0}, {"seasonal"}, ["elapsed", "speed"]),
    ({"crs_elapsed_time": None}, set(), ["elapsed", "speed"]),
    ({"crs_elapsed_time": nan}, set(), ["elapsed", "speed"]),
    ({"crs_elapsed_time": 11.0}, {"lenient", "seasonal"}, ["speed"]),
    ({"crs_elapsed_time": 60.0, "distance": 700.0}, {"lenient", "seasonal"}, ["speed"]),
    ({"crs_elapsed_time": 600.0, "distance": 500.0}, NON_STRICT_PROFILES, ["speed"]),
    (
        {"crs_elapsed_time": 1200.0, "distance": 12000.0},
        NON_STRICT_PROFILES,
        ["distance"],
    ),
    ({"distance": 10.0}, {"seasonal"}, ["distance", "speed"]),
    ({"crs_dep_time": 1275}, NON_STRICT_PROFILES, ["dep_time"]),
    ({"crs_dep_time": 2400}, {"seasonal"}, ["dep_time"]),
    ({"crs_arr_time": 2400}, NON_STRICT_PROFILES, ["arr_time"]),
    ({"crs_arr_time": None}, NON_STRICT_PROFILES, ["arr_time"]),
    ({"dest": "AAA"}, {"seasonal"}, ["endpoints"]),
    ({"dest": None}, set(), ["endpoints", "names"]),
    ({"airline": ""}, NON_STRICT_PROFILES, ["names"]),
    ({"airline": None}, set(), ["names"]),
    ({"cancelled": None}, set(), ["not_cancelled"]),
    ({"diverted": 1.0}, set(), ["not_diverted"]),
    ({"fl_date": None}, {"baseline", "lenient"}, ["date"]),
]


def test_each_profile_retains_expected_edge_cases(spark):
    flights = make_flights_df(spark, [overrides for overrides, _, _ in EDGE_CASES])
    for profile in PROFILES:
        valid_ids = {row.flight_id for row in profile.clean(flights).collect()}
        assert valid_ids == {
            n for n, (_, names, _) in enumerate(EDGE_CASES) if profile.name in names
        }


def test_rejected_flights_list_all_failed_rules(spark):
    flights = make_flights_df(spark, [overrides for overrides, _, _ in EDGE_CASES])
    failed_rules = {
        row.flight_id: row.failed_rules for row in STRICT.rejected(flights).collect()
    }
    assert failed_rules == {
        n: rules for n, (_, _, rules) in enumerate(EDGE_CASES) if rules
    }


def test_label_handles_threshold_boundary_and_missing_delay(spark):
    flights = make_flights_df(
        spark, [{"arr_delay": delay} for delay in (15.0, 15.5, None, nan)]
    )
    columns = ["flight_id", "is_delayed"]
    assert dict(STRICT.clean(flights, columns).collect()) == {0: 0, 1: 1, 2: 0, 3: 1}
    assert dict(STRICT.with_known_delay().clean(flights, columns).collect()) == {
        0: 0,
        1: 1,
    }


def test_date_and_time_features(spark):
    sunday_flights = make_flights_df(
        spark, [{"fl_date": date(2023, 10, 1), "crs_dep_time": -5}]
    )
    row = SEASONAL.clean(sunday_flights).first()
    assert (row.month_num, row.day_of_week, row.dep_hour, row.route) == (
        10,
        1,
        -1,
        "AAA-BBB",
    )


def test_conform_to_schema_ignores_case_and_adds_missing_columns(spark):
    partial_df = spark.sql(
        "SELECT '2023-01-01' AS FL_DATE, 'AAA' AS Origin, 1 AS other"
    )
    row = conform_to_schema(partial_df).first()
    assert list(row.asDict()) == FLIGHTS.names
    assert (row.fl_date, row.origin, row.dest) == (date(2023, 1, 1), "AAA", None)


def test_demo_flights_pass_strict_validation(spark):
    class_counts = STRICT.clean(demo_flights(spark)).groupBy("is_delayed").count()
    assert dict(class_counts.collect()) == {0: 300, 1: 200}


def test_cleaning_reports_counts_and_quarantines_records_unchanged(
    spark, tmp_path, out
):
    rows = make_flight_rows(
        [{}, {}, {"cancelled": 1.0}, {"airline": " Padded ", "distance": -1.0}]
    )
    write_table(tmp_path, "flights", rows)
    validation.clean_strict(spark, str(tmp_path), out.folder)
    validation.rejected_flights(spark, str(tmp_path), out.folder)
    assert out.figures() == {
        "raw_flights": 4,
        "operated_flights": 3,
        "clean_flights": 2,
    }
    assert out.read("clean_flights").count() == 2
    quarantined = out.read("rejected_flights").drop("failed_rules").orderBy("flight_id")
    assert [row.asDict() for row in quarantined.collect()] == rows[2:]


def test_exploration_report_creates_view_matrix_and_metrics(spark, small_source, out):
    analysis.exploration_report(spark, small_source, out.folder)
    expected = run_reference_sql("clean_strict", small_source)
    metrics = out.figures()
    assert spark.sql("SELECT count(*) FROM clean_flights").first()[0] == len(expected)
    assert out.read("airline_hour_matrix").count() == expected.airline.nunique()
    assert metrics["operated_flights"] == len(
        run_reference_sql("operated_flights", small_source)
    )
    assert metrics["clean_flights"] == len(expected)
    assert metrics["departures_by_origin_seconds"] > 0
