"""Standalone reports on delays (strictly cleaned flights) and traffic (operated flights)."""

from pyspark.sql import DataFrame, SparkSession

from blocktime.operators import delay_rates, estimates, traffic
from blocktime.operators.categories import NAMES_AND_ROUTE
from blocktime.operators.cleaning import OPERATED, STRICT
from blocktime.sources.datasets import read_flights
from blocktime.sources.output import Output


def _read_clean_flights(spark: SparkSession, source: str, *columns: str) -> DataFrame:
    return STRICT.clean(read_flights(spark, source), columns)


def _read_operated_flights(spark: SparkSession, source: str) -> DataFrame:
    return OPERATED.clean(read_flights(spark, source))


def delay_by_weekday(spark: SparkSession, source: str) -> DataFrame:
    """Compute the delay rate by day of week (Monday = 1, Sunday = 7)."""
    return delay_rates.WEEKDAY.of(_read_clean_flights(spark, source))


def delay_by_hour(spark: SparkSession, source: str) -> DataFrame:
    """Compute the delay rate and flight count by scheduled departure hour."""
    return delay_rates.HOUR.of(_read_clean_flights(spark, source))


def delay_by_distance_band(spark: SparkSession, source: str) -> DataFrame:
    """Compute the delay rate and flight count for seven distance bands."""
    return delay_rates.DISTANCE.of(_read_clean_flights(spark, source))


def delay_by_haul(spark: SparkSession, source: str) -> DataFrame:
    """Compute the delay rate of short, medium, long and very long flights."""
    return delay_rates.HAUL.of(_read_clean_flights(spark, source))


def delay_by_airline(spark: SparkSession, source: str) -> DataFrame:
    """Rank all airlines by delay rate."""
    return delay_rates.AIRLINE.of(_read_clean_flights(spark, source))


def delay_by_airline_hour(spark: SparkSession, source: str) -> DataFrame:
    """Compute the delay rate by airline and departure hour."""
    return delay_rates.AIRLINE_HOUR.of(_read_clean_flights(spark, source))


def airline_hour_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Pivot delay rates for a heat map, with airlines as rows and hours as columns."""
    return delay_rates.pivot_by_hour(delay_by_airline_hour(spark, source))


def worst_origins(spark: SparkSession, source: str) -> DataFrame:
    """Return the top five origins by delay rate among those with over 1,000 flights."""
    return delay_rates.WORST_ORIGINS.of(_read_clean_flights(spark, source))


def worst_routes(spark: SparkSession, source: str) -> DataFrame:
    """Return the top ten routes by delay rate among those with over 500 flights."""
    return delay_rates.WORST_ROUTES.of(_read_clean_flights(spark, source))


def worst_routes_per_airline(spark: SparkSession, source: str) -> DataFrame:
    """Return each airline's top ten routes by delay rate among those it flew over 50 times."""
    return delay_rates.worst_routes_per_airline(_read_clean_flights(spark, source))


def delay_by_departure_congestion(spark: SparkSession, source: str) -> DataFrame:
    """Compute the delay rate by the number of other departures within 30 minutes."""
    clean = _read_clean_flights(
        spark, source, "origin", "fl_date", "dep_minute", "is_delayed"
    )
    return delay_rates.rate_by_congestion(clean)


def delay_by_season_and_time(spark: SparkSession, source: str) -> DataFrame:
    """Compute a delay rate cube over month, weekday and time of day (-1 means all values)."""
    keys = ("month_num", "day_of_week", "time_bin")
    return delay_rates.rate_cube(
        _read_clean_flights(spark, source, *keys, "is_delayed"), keys
    )


def sampled_delay_rates(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each airline's delay rate from a 10% sample, with its standard error."""
    return estimates.estimate_delay_rates(_read_clean_flights(spark, source))


def approx_category_counts(spark: SparkSession, source: str) -> DataFrame:
    """Estimate airline, airport and route cardinalities, to size encodings before training."""
    return estimates.approx_distinct_counts(
        _read_clean_flights(spark, source), NAMES_AND_ROUTE
    )


def approx_delay_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate median and tail delays per airline, which the 15-minute label does not capture."""
    return estimates.delay_quantiles(
        _read_clean_flights(spark, source, "airline", "arr_delay")
    )


def departures_by_origin(spark: SparkSession, source: str) -> DataFrame:
    """Count operated flights per origin, without validating them."""
    return traffic.departures_by_origin(_read_operated_flights(spark, source))


def distance_by_airline(spark: SparkSession, source: str) -> DataFrame:
    """Compute each airline's operated flight count and mean and maximum distance."""
    return traffic.distance_by_airline(_read_operated_flights(spark, source))


def same_day_origin_pairs(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Count the ordered pairs of operated flights with the same origin and date."""
    out = Output(spark, output)
    pairs = out.write(
        "same_day_origin_pairs",
        traffic.count_same_day_pairs(_read_operated_flights(spark, source)),
    )
    out.report(flight_pairs=traffic.count_total_pairs(pairs))
    return pairs
