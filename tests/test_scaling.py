"""Test the properties that let jobs scale to large, skewed datasets."""

import re
from itertools import accumulate
from random import Random
from unittest import mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit, spark_partition_id

from blocktime.catalog import discover_jobs
from blocktime.operators import ordering
from blocktime.operators.curves import ScoreCurve
from blocktime.operators.joins import LookupTable, salted_join
from blocktime.session import (
    BROADCAST_BYTES,
    HOT_KEY_ROWS,
    new_scratch_path,
    get_shared_dir,
)
from blocktime.sources.datasets import read_flights
from blocktime.sources.literals import create_literal_df
from tests.helpers import get_query_plan


@pytest.fixture
def fixed_plans(configure):
    """Disable AQE, which coalesces small partitions, and automatic broadcast joins."""
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


def largest_task_share(df: DataFrame) -> float:
    partition_ids = (
        df.withColumn("task", spark_partition_id()).toArrow().to_pandas().task
    )
    return partition_ids.value_counts(normalize=True).max()


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        ("clean_seasonal", 0),
        ("sample_fractions", 0),
        ("split_train_test", 0),
        ("airline_hour_matrix", 2),
        ("delay_by_hour", 2),
        ("worst_routes", 1),
        ("confusion_matrix", 1),
        ("validation_funnel", 2),
        ("threshold_sweep", 2),
    ],
)
def test_job_plan_has_one_scan_and_expected_shuffle_count(
    spark, fixed_plans, small_source, job, shuffles
):
    plan = get_query_plan(discover_jobs()[job](spark, small_source), "simple")
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, shuffles)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_source):
    plan = get_query_plan(discover_jobs()["delay_by_hour"](spark, small_source))
    filters, schema = (
        re.search(f"{field}: .*", plan)[0] for field in ("PushedFilters", "ReadSchema")
    )
    assert (
        "EqualTo(cancelled,0.0)" in filters and "LessThan(distance,10000.0)" in filters
    )
    assert "flight_id" not in schema and "dep_delay" not in schema


@pytest.mark.parametrize(
    ("job", "scans"), [("precision_recall_points", 1), ("metrics_by_airline", 2)]
)
def test_curve_plan_branches_reuse_one_aggregation(spark, small_source, job, scans):
    result = discover_jobs()[job](spark, small_source)
    result.collect()
    assert (
        get_query_plan(result, "simple").split("Initial Plan")[0].count("FileScan")
        == scans
    )


def test_row_numbers_are_consecutive_across_range_partitions(spark, fixed_plans):
    df = spark.range(1000).selectExpr("id", "IF(id % 2 = 0, 0, id % 7) AS day")
    numbered = ordering.add_row_numbers(df, [desc("day"), "id"], "number")
    sorted_rows = sorted(numbered.collect(), key=lambda row: (-row.day, row.id))
    assert [row.number for row in sorted_rows] == list(range(1, 1001))
    assert largest_task_share(numbered) < 0.2


def test_groups_are_numbered_independently_across_range_partitions(spark, fixed_plans):
    df = spark.range(1000).selectExpr("id", "nullif(least(id % 10, 3), 0) AS name")
    numbered, segments = ordering.add_row_numbers_by_group(
        df, ["name"], [desc("id")], "number"
    )
    for _, group in numbered.toPandas().sort_values("id").groupby("name", dropna=False):
        assert list(group.number) == list(range(len(group), 0, -1))
    assert sum(segment.size for segment in segments if segment.name == 3) == 700
    assert largest_task_share(numbered) < 0.2


@pytest.mark.parametrize(
    ("job", "scans"), [("exploration_report", 2), ("balance_one_to_one", 2)]
)
def test_counts_do_not_trigger_extra_scans(
    spark, monkeypatch, small_source, out, job, scans
):
    flights = read_flights(spark, small_source)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_df = flights.mapInArrow(count_rows, flights.schema)
    monkeypatch.setattr(
        f"{discover_jobs()[job].__module__}.read_flights", lambda *_: instrumented_df
    )
    discover_jobs()[job](spark, small_source, out.folder).collect()
    assert rows_read.value == scans * flights.count()


@pytest.mark.parametrize(
    "limits", [[], [-7.0, 3.0, 3.5, 40.0], list(map(float, range(-50, 50)))]
)
def test_running_totals_are_independent_of_range_boundaries(spark, limits):
    rng = Random(3)
    groups = {
        group: [(value, rng.randrange(9)) for value in rng.sample(range(-50, 50), size)]
        for group, size in [("large", 90), ("single", 1), (None, 20)]
    }
    rows = [(group, *record) for group, records in groups.items() for record in records]
    df = create_literal_df(spark, rows, "name string, value double, amount bigint")
    expected = set()
    for group, records in groups.items():
        values, amounts = zip(*sorted(records, reverse=True))
        expected |= {
            (group, *row, sum(amounts))
            for row in zip(values, amounts, accumulate(amounts))
        }
    totals = ordering.with_running_totals(df, "value", limits, ["amount"], ["name"])
    assert (
        set(totals.select(*df.columns, "running_amount", "total_amount").collect())
        == expected
    )


def test_single_model_curve_with_distinct_scores_avoids_skew(
    spark, fixed_plans, monkeypatch
):
    monkeypatch.setattr(ordering, "MIN_ROWS_PER_RANGE", 100)
    scored = spark.range(20_000).selectExpr(
        "'only' AS model_name",
        "1e6 + id / 1e9 AS score",
        "int(id % 5 = 0) AS is_delayed",
    )
    assert largest_task_share(ScoreCurve.exact(scored).roc_points()) < 0.25


def test_salted_join_distributes_hot_key_and_matches_left_join(
    spark, fixed_plans, configure
):
    configure(HOT_KEY_ROWS.name, 1000)
    fact_df = spark.range(12_000).selectExpr(
        "id", "IF(id % 2 = 0, 7, nullif(id, 1)) AS key"
    )
    lookup_df = spark.range(6000).selectExpr("id AS key", "-id AS value")
    joined = salted_join(fact_df, lookup_df, ["key"])
    assert (
        joined.orderBy("id").collect()
        == fact_df.join(lookup_df, "key", "left").sort("id").collect()
    )
    assert largest_task_share(joined) < 0.25


def test_lookup_is_broadcast_only_below_size_threshold(spark, fixed_plans, configure):
    configure(BROADCAST_BYTES.name, 100_000)
    for text_length, should_broadcast in [(10, True), (20_000, False)]:
        lookup_df = spark.range(10).selectExpr(
            "id", f"repeat('x', {text_length}) AS text"
        )
        joined = LookupTable.measure(lookup_df, ["id"]).attach(spark.range(100))
        assert ("BroadcastHashJoin" in get_query_plan(joined)) == should_broadcast


def test_key_lookup_pushes_range_filter_down_to_every_scan(spark, small_source, out):
    table = out.keyed_table("flights", ["flight_id"])
    flights = read_flights(spark, small_source)
    table.replace(flights)
    table.upsert(flights.withColumn("airline", lit("Corrected")), version=1)
    keys_df = create_literal_df(spark, [(40,), (44,), (44,)], "flight_id bigint")
    matched_df = table.look_up(keys_df)
    for filters in re.findall("PushedFilters: .*", get_query_plan(matched_df)):
        assert (
            "GreaterThanOrEqual(flight_id,40), LessThanOrEqual(flight_id,44)" in filters
        )
    assert [row.airline for row in matched_df.collect()] == ["Corrected"] * 2


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark).startswith(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    session = mock.Mock(
        **{"conf.get.return_value": None, "sparkContext.master": master}
    )
    session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session)
