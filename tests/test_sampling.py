from fractions import Fraction

import pandas as pd
import pytest
from pyspark.sql import DataFrame

from blocktime.operators import sampling
from blocktime.operators.balancing import ClassCounts, Undersampling
from blocktime.plans import samples
from blocktime.sources.datasets import read_flights
from tests.helpers import run_reference_sql, is_plausible


def ids(df: DataFrame) -> list[int]:
    return sorted(row.flight_id for row in df.collect())


def assert_uniform_sample(
    population: pd.DataFrame, sample: pd.DataFrame, fraction: float
) -> None:
    assert (
        sample.flight_id.is_unique and sample.flight_id.isin(population.flight_id).all()
    )
    is_sampled = population.flight_id.isin(sample.flight_id)
    assert is_plausible(is_sampled.sum(), fraction * len(population))
    for key in (
        population.airline,
        population.origin,
        population.fl_date.astype(str).str[:7],
    ):
        for count, size in (
            is_sampled.groupby(key).agg(["sum", "size"]).itertuples(index=False)
        ):
            assert is_plausible(count, fraction * size)


@pytest.fixture(scope="module")
def raw(spark, medium_source) -> pd.DataFrame:
    return read_flights(spark, medium_source).toArrow().to_pandas()


@pytest.fixture(scope="module")
def clean(medium_source) -> pd.DataFrame:
    return run_reference_sql("clean_strict", medium_source)


def test_fraction_samples(spark, medium_source, raw):
    sampled = samples.sample_fractions(spark, medium_source).toArrow().to_pandas()
    assert (sampled.data_percent == 100).sum() == len(raw)
    for percent in (10, 20, 50):
        assert_uniform_sample(
            raw, sampled[sampled.data_percent == percent], percent / 100
        )


def test_exact_sample(spark, medium_source, raw):
    sampled = samples.sample_exact_size(spark, medium_source).toPandas()
    assert len(sampled) == round(len(raw) / 10)
    assert_uniform_sample(raw, sampled, 0.1)


@pytest.mark.parametrize(("rows", "drawn"), [(0, 0), (5, 0), (6, 1), (15, 2), (25, 2)])
def test_exact_sample_size_rounds_half_to_even(spark, rows, drawn):
    flights = spark.range(rows).toDF("flight_id")
    assert sampling.sample_exact(flights, Fraction(1, 10)).count() == drawn


def test_sampling_is_independent_of_partitioning_and_pass_count(spark):
    flights = spark.range(30_000).toDF("flight_id")
    fraction = Fraction(1, 3)
    repartitioned = flights.repartition(7)
    assert ids(sampling.sample(flights, 0.3)) == ids(
        sampling.sample(repartitioned, 0.3)
    )
    multi_pass_sample = sampling.sample_exact(repartitioned, fraction, sortable_rows=1)
    assert ids(sampling.sample_exact(flights, fraction)) == ids(multi_pass_sample)


def test_sample_split_and_fold_are_independent(spark):
    flights = spark.range(100_000).selectExpr("id * 1024 AS flight_id")
    counts_df = flights.groupBy(
        sampling.is_sampled(0.1), sampling.assign_split(), sampling.fold(3)
    ).count()
    counts = counts_df.collect()
    assert len(counts) == 12
    for is_sampled, split, _, count in counts:
        probability = (
            (0.1 if is_sampled else 0.9) * (0.2 if split == "test" else 0.8) / 3
        )
        assert is_plausible(count, 100_000 * probability)


def test_train_test_split(spark, medium_source, clean):
    split = samples.split_train_test(spark, medium_source).toPandas()
    assert sorted(split.flight_id) == sorted(clean.flight_id)
    assert set(split.role) == {"train", "test"}
    assert_uniform_sample(clean, split[split.role == "test"], 0.2)


def test_balance_one_to_one(spark, medium_source, clean, out):
    balanced = samples.balance_one_to_one(spark, medium_source, out.folder).toPandas()
    on_time = clean[clean.is_delayed == 0]
    num_delayed = clean.is_delayed.sum()
    assert balanced.is_delayed.sum() == num_delayed
    assert_uniform_sample(
        on_time, balanced[balanced.is_delayed == 0], num_delayed / len(on_time)
    )
    assert out.figures() == {
        "before": {"on_time": len(on_time), "delayed": num_delayed},
        "after": {"on_time": len(balanced) - num_delayed, "delayed": num_delayed},
    }


def test_capped_samples_are_stored_in_date_order(spark, medium_source, clean, out):
    capped_df = samples.balance_capped(spark, medium_source, out.folder)
    stored = pd.concat(map(pd.read_parquet, sorted(capped_df.inputFiles())))
    on_time = clean[clean.is_delayed == 0]
    num_delayed = clean.is_delayed.sum()
    for ratio in (1, 2):
        sample = stored[stored.on_time_ratio == ratio]
        assert sample.fl_date.is_monotonic_increasing
        assert_uniform_sample(
            on_time, sample[sample.is_delayed == 0], ratio * num_delayed / len(on_time)
        )
        expected_counts = {"on_time": len(sample) - num_delayed, "delayed": num_delayed}
        assert out.figures()["reached"][str(ratio)] == expected_counts


def test_capped_samples_contain_about_100000_delayed_flights(
    spark, crowded_source, out
):
    samples.balance_capped(spark, crowded_source, out.folder)
    for ratio, class_counts in out.figures()["reached"].items():
        assert is_plausible(class_counts["delayed"], 100_000)
        assert is_plausible(class_counts["on_time"], int(ratio) * 100_000)


@pytest.mark.parametrize(
    ("before", "after"),
    [((40_000, 10_000), (4000, 2000)), ((300, 5000), (300, 2000)), ((300, 0), (0, 0))],
)
def test_cap_and_ratio_determine_class_sizes(spark, before, after):
    counts = ClassCounts(*before)
    flights = spark.range(sum(counts)).selectExpr(
        "id AS flight_id", f"int(id < {counts.delayed}) AS is_delayed"
    )
    sampler = Undersampling(on_time_ratio=2, cap=2000)
    assert sampler.targets(counts) == after
    assert all(
        map(is_plausible, ClassCounts.of(flights.where(sampler.keeps(counts))), after)
    )


def test_flights_are_stored_in_date_order(spark, configure, small_source):
    configure("spark.sql.adaptive.enabled", False)
    files = sorted(samples.flights_in_date_order(spark, small_source).inputFiles())
    stored = pd.concat(map(pd.read_parquet, files))
    expected = run_reference_sql("flights_in_date_order", small_source).sort_values(
        "row_no"
    )
    assert len(files) > 1 and list(stored.flight_id) == list(expected.flight_id)
