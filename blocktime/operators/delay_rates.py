"""Delay rate aggregations over cleaned flights, by arbitrary grouping keys."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    desc,
    expr,
    grouping,
    row_number,
    try_divide,
    when,
)

from blocktime.functions import flight
from blocktime.operators.ordering import add_row_numbers
from blocktime.session import materialize

HOURS = range(24)


def count_delays(grouped: GroupedData) -> DataFrame:
    """Count ``total_flights`` and ``delayed_flights`` per group. Supports streaming input."""
    return grouped.agg(
        count("*").alias("total_flights"), F.sum("is_delayed").alias("delayed_flights")
    )


def sum_counts(grouped: GroupedData) -> DataFrame:
    """Roll up the results of ``count_delays`` to a coarser grain."""
    return grouped.agg(
        F.sum("total_flights").alias("total_flights"),
        F.sum("delayed_flights").alias("delayed_flights"),
    )


def with_delay_rate(counts: DataFrame) -> DataFrame:
    """Add ``delay_rate`` to the result of ``count_delays``; null for groups with no flights."""
    return counts.withColumn(
        "delay_rate", try_divide("delayed_flights", "total_flights")
    )


def _as_rates(counts: DataFrame) -> DataFrame:
    return with_delay_rate(counts).drop("delayed_flights")


def rank_by_rate(
    rates: DataFrame, keys: Sequence[str], top: int | None = None
) -> DataFrame:
    """Rank groups by descending delay rate, breaking ties by key; optionally keep the ``top`` N."""
    order_by = [desc("delay_rate"), *keys]
    if top is None:
        ranked = add_row_numbers(rates, order_by, "delay_rank")
    else:
        top_rates = rates.orderBy(*order_by).limit(top)
        ranked = top_rates.withColumn(
            "delay_rank", row_number().over(Window.orderBy(*order_by))
        )
    return ranked.select(
        *keys, F.col("delay_rank").cast("int"), "total_flights", "delay_rate"
    )


@dataclass(frozen=True)
class ReportSpec:
    """The grouping keys, ranking and filters that define a delay rate report.

    Each key maps to a function that builds its expression, or to None for an existing column.
    Groups must have more than ``min_flights`` flights. ``labels`` lists the keys to use as display
    labels, if only a subset applies.
    """

    name: str
    keys: Mapping[str, Callable[[], Column] | None]
    ranked: bool = False
    top: int | None = None
    min_flights: int = 0
    labels: Sequence[str] = ()

    def key_columns(self) -> dict[str, Column]:
        return {
            name: expr_fn() if expr_fn else F.col(name)
            for name, expr_fn in self.keys.items()
        }

    def of(self, clean_flights: DataFrame) -> DataFrame:
        """Compute the report from cleaned flights."""
        keys = [column.alias(name) for name, column in self.key_columns().items()]
        return self.from_counts(count_delays(clean_flights.groupBy(*keys)))

    def from_counts(self, counts: DataFrame) -> DataFrame:
        """Compute the report from aggregated counts, sorted by rank if ranked, otherwise by key."""
        rates = _as_rates(counts.filter(F.col("total_flights") > self.min_flights))
        keys = list(self.keys)
        return (
            rank_by_rate(rates, keys, self.top) if self.ranked else rates.orderBy(*keys)
        )


WEEKDAY = ReportSpec(
    "weekday",
    {
        "day_num": flight.iso_weekday,
        "day_name": lambda: flight.day_name(flight.iso_weekday()),
    },
    labels=["day_name"],
)
HOUR = ReportSpec("hour", {"dep_hour": None})
DISTANCE = ReportSpec("distance", {"distance_bin": flight.distance_band})
HAUL = ReportSpec(
    "haul", {"distance_bin": lambda: flight.distance_band(flight.HAUL_BANDS)}
)
AIRLINE = ReportSpec("airline", {"airline": None}, ranked=True)
AIRLINE_HOUR = ReportSpec("airline_hour", {"airline": None, "dep_hour": None})
WORST_ORIGINS = ReportSpec(
    "origin", {"origin": None}, ranked=True, top=5, min_flights=1000
)
WORST_ROUTES = ReportSpec(
    "route",
    {"route": lambda: flight.route(" -> ")},
    ranked=True,
    top=10,
    min_flights=500,
)


def compute_reports(
    clean_flights: DataFrame, reports: Sequence[ReportSpec]
) -> dict[str, DataFrame]:
    """Compute multiple reports with one scan and one shuffle, using grouping sets."""
    report_keys = {
        report.name: {
            f"{report.name}__{key}": col for key, col in report.key_columns().items()
        }
        for report in reports
    }
    all_keys = {
        alias: column for keys in report_keys.values() for alias, column in keys.items()
    }
    report_name = coalesce(
        *[when(grouping(min(keys)) == 0, name) for name, keys in report_keys.items()]
    )
    counts = materialize(
        clean_flights.withColumns(all_keys)
        .groupingSets([list(keys) for keys in report_keys.values()], *all_keys)
        .agg(
            report_name.alias("report"),
            count("*").alias("total_flights"),
            F.sum("is_delayed").alias("delayed_flights"),
        )
    )
    return {
        report.name: report.from_counts(
            counts.filter(F.col("report") == report.name)
            .select(*report_keys[report.name], "total_flights", "delayed_flights")
            .toDF(*report.keys, "total_flights", "delayed_flights")
        )
        for report in reports
    }


def pivot_by_hour(airline_hour_rates: DataFrame) -> DataFrame:
    """Pivot each airline's hourly delay rates into the columns ``hour_0`` to ``hour_23``."""
    return airline_hour_rates.groupBy("airline").agg(
        *[
            expr(f"max(IF(dep_hour = {hour}, delay_rate, NULL)) AS hour_{hour}")
            for hour in HOURS
        ]
    )


def worst_routes_per_airline(
    clean_flights: DataFrame, top: int = 10, min_flights: int = 50
) -> DataFrame:
    """Return each airline's ``top`` routes by delay rate, along with its overall delay rate."""
    route_counts = count_delays(
        clean_flights.groupBy("airline", flight.route(" -> ").alias("route"))
    )
    airline_rates = with_delay_rate(sum_counts(route_counts.groupBy("airline"))).select(
        "airline", F.col("delay_rate").alias("airline_delay_rate")
    )
    # Spark applies the rank limit per task before the shuffle, so large airlines do not cause skew.
    rank_window = Window.partitionBy("airline").orderBy(desc("delay_rate"), "route")
    return (
        with_delay_rate(route_counts.filter(F.col("total_flights") > min_flights))
        .withColumn("delay_rank", row_number().over(rank_window))
        .filter(F.col("delay_rank") <= top)
        .select("airline", "route", "delay_rank", "total_flights", "delay_rate")
        .join(airline_rates, "airline")
    )


def rate_cube(
    clean_flights: DataFrame, keys: Sequence[str], sentinel: int = -1
) -> DataFrame:
    """Cube delay rates over non-null integer ``keys``, setting rolled-up keys to ``sentinel``."""
    base_counts = count_delays(clean_flights.groupBy(*keys))
    return _as_rates(sum_counts(base_counts.cube(*keys))).fillna(sentinel, list(keys))


def rate_by_congestion(clean_flights: DataFrame, minutes: int = 30) -> DataFrame:
    """Compute delay rates by the number of nearby departures.

    These are the other flights with the same origin and date that depart within ``minutes``.
    Pre-aggregating by ``dep_minute`` caps each window partition at 1,440 rows, however busy the
    airport is, and no self-join is needed.
    """
    minute_counts = count_delays(
        clean_flights.groupBy("origin", "fl_date", "dep_minute")
    )
    day_window = Window.partitionBy("origin", "fl_date").orderBy("dep_minute")
    nearby_count = (
        F.sum("total_flights").over(day_window.rangeBetween(-minutes, minutes)) - 1
    )
    return _as_rates(
        sum_counts(
            minute_counts.withColumn("nearby_flights", nearby_count).groupBy(
                "nearby_flights"
            )
        )
    )
