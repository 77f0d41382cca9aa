"""Approximate statistics for cleaned flights, using mergeable sketches and sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
)

from blocktime.functions import flight
from blocktime.operators.sampling import sample

# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
PERCENTILES = (50, 75, 90, 95, 99)


def approx_distinct_counts(
    clean_flights: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Estimate each feature's distinct count, per month and overall (period ``all``)."""
    monthly_sketches = clean_flights.groupBy(flight.month_start().alias("month")).agg(
        count("*").alias("total_flights"),
        *[hll_sketch_agg(name, HLL_BITS).alias(name) for name in features],
    )
    estimates = monthly_sketches.rollup("month").agg(
        F.sum("total_flights").alias("total_flights"),
        *[hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in features],
    )
    return (
        estimates.withColumn(
            "period", coalesce(date_format("month", "yyyy-MM"), lit("all"))
        )
        .unpivot(
            ["period", "total_flights"], list(features), "feature", "approx_levels"
        )
        .select("period", "feature", "total_flights", "approx_levels")
    )


def delay_quantiles(
    clean_flights: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate arrival delay percentiles per airline, ignoring missing delays."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        clean_flights.filter(flight.is_number(col("arr_delay")))
        .groupBy("airline")
        .agg(
            count("*").alias("known_flights"),
            percentile_approx("arr_delay", probabilities, QUANTILE_ACCURACY).alias(
                "delays"
            ),
        )
        .select(
            "*",
            explode(map_from_arrays(lit(list(percentiles)), "delays")).alias(
                "percentile", "delay_minutes"
            ),
        )
        .select("airline", "percentile", "known_flights", "delay_minutes")
    )


def estimate_delay_rates(clean_flights: DataFrame, fraction: float = 0.1) -> DataFrame:
    """Estimate each airline's delay rate and its standard error from a random sample."""
    return (
        sample(clean_flights, fraction)
        .groupBy("airline")
        .agg(count("*").alias("sampled_flights"), avg("is_delayed").alias("delay_rate"))
        .selectExpr(
            "*",
            "sqrt(delay_rate * (1 - delay_rate) / sampled_flights) AS standard_error",
        )
    )
