"""Jobs for sampling, train/test splitting and class balancing."""

from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from blocktime.operators import balancing, sampling
from blocktime.operators.balancing import ClassCounts
from blocktime.operators.cleaning import STRICT
from blocktime.operators.ordering import add_row_numbers
from blocktime.session import cached
from blocktime.sources.datasets import read_flights
from blocktime.sources.output import Output

SAMPLE_PERCENTS = (10, 20, 50, 100)
SAMPLE_COLUMNS = ("flight_id", "fl_date", "airline", "origin")


def sample_fractions(spark: SparkSession, source: str) -> DataFrame:
    """Draw deterministic 10%, 20%, 50% and 100% samples of the raw flights."""
    flights = read_flights(spark, source).select(*SAMPLE_COLUMNS)
    return sampling.sample_by_percents(flights, SAMPLE_PERCENTS)


def sample_exact_size(spark: SparkSession, source: str) -> DataFrame:
    """Draw a deterministic sample of exactly 10% of the raw flights."""
    flights = read_flights(spark, source).select(*SAMPLE_COLUMNS)
    return sampling.sample_exact(flights, Fraction(1, 10))


def split_train_test(spark: SparkSession, source: str) -> DataFrame:
    """Assign the clean flights to a deterministic 80/20 train/test split."""
    clean = STRICT.clean(read_flights(spark, source), ["flight_id", "is_delayed"])
    return clean.withColumn("role", sampling.assign_split())


def class_balance(spark: SparkSession, source: str) -> DataFrame:
    """Count on-time and delayed flights, with their ratio and the smoothed class weights."""
    return balancing.class_balance(STRICT.clean(read_flights(spark, source)))


def balance_one_to_one(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Undersample on-time flights to a class ratio of about 1:1 and write ``balanced_flights``."""
    out = Output(spark, output)
    clean = STRICT.clean(
        read_flights(spark, source), ["flight_id", "fl_date", "is_delayed"]
    )
    before = ClassCounts.of(clean)
    after = Observation()
    count_exprs = [
        expr(f"count_if(is_delayed = {label}) AS {name}")
        for label, name in enumerate(before._fields)
    ]
    undersampled = clean.filter(balancing.ONE_TO_ONE.keeps(before)).observe(
        after, *count_exprs
    )
    balanced = out.write("balanced_flights", undersampled)
    out.report(before=before._asdict(), after=after.get)
    return balanced


def balance_capped(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build training sets of up to 100,000 delayed flights, with on-time ratios of 1:1 and 2:1.

    Both are written to ``training_sets``, each sorted by date.
    """
    out = Output(spark, output)
    clean = STRICT.clean(read_flights(spark, source))
    counts = ClassCounts.of(clean)
    strategies = (balancing.CAPPED_ONE_TO_ONE, balancing.CAPPED_ONE_TO_TWO)
    # A sort reads its input twice, so cache the small capped sets to avoid rescanning all flights.
    with cached(balancing.undersample_each(clean, strategies, counts)) as undersampled:
        training_sets = out.write(
            "training_sets",
            undersampled.orderBy("on_time_ratio", "fl_date", "flight_id"),
        )
    sizes = (
        training_sets.groupBy("on_time_ratio")
        .pivot("is_delayed", [0, 1])
        .count()
        .fillna(0)
        .collect()
    )
    out.report(
        target={
            strategy.on_time_ratio: strategy.targets(counts)._asdict()
            for strategy in strategies
        },
        reached={
            ratio: ClassCounts(*class_counts)._asdict()
            for ratio, *class_counts in sorted(sizes)
        },
    )
    return training_sets.select("on_time_ratio", "flight_id", "fl_date", "is_delayed")


def flights_in_date_order(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the clean flights of both classes sorted by date and ID, and add row numbers."""
    clean = STRICT.clean(read_flights(spark, source))
    write_sorted = partial(Output(spark, output).write, "flights_in_date_order")
    numbered = add_row_numbers(clean, ["fl_date", "flight_id"], "row_no", write_sorted)
    return numbered.select("flight_id", "row_no", "fl_date", "is_delayed")
