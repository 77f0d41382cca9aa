"""Traffic statistics for operated flights."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count


def departures_by_origin(flights: DataFrame) -> DataFrame:
    """Count flights per origin. Null origins form their own group."""
    return flights.groupBy("origin").agg(count("*").alias("total_flights"))


def distance_by_airline(flights: DataFrame) -> DataFrame:
    """Compute each airline's flight count and the mean and maximum of its non-null distances."""
    return flights.groupBy("airline").agg(
        count("*").alias("total_flights"),
        avg("distance").alias("avg_distance"),
        F.max("distance").alias("max_distance"),
    )


def count_same_day_pairs(flights: DataFrame) -> DataFrame:
    """For each origin, count the rows that a self-join of its flights on date would produce.

    A day with n departures has n^2 ordered pairs, so summing the squared daily counts avoids the
    join, whose output grows quadratically at hub airports.
    """
    daily_counts = (
        flights.dropna(subset=["origin", "fl_date"])
        .groupBy("origin", "fl_date")
        .count()
    )
    return daily_counts.groupBy("origin").agg(
        F.sum("count").alias("total_flights"),
        count("*").alias("active_days"),
        F.sum(col("count") * col("count")).alias("flight_pairs"),
    )


def count_total_pairs(pair_counts: DataFrame) -> int:
    """Sum the pair counts from ``count_same_day_pairs`` across all origins."""
    return int(
        pair_counts.agg(F.sum(col("flight_pairs").cast("decimal(38, 0)"))).first()[0]
        or 0
    )
