"""Derived columns for a flight record: label, time and date parts, route and distance band."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    element_at,
    expr,
    floor,
    isnan,
    least,
    lit,
    trunc,
    weekday,
    when,
)

DELAY_MINUTES = 15

DAY_NAMES = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")

# Report labels mapped to their inclusive upper bound in miles; the last band is unbounded.
DISTANCE_BANDS = {
    "1. (0-250 mi)": 250,
    "2. (251-500 mi)": 500,
    "3. (501-750 mi)": 750,
    "4. (751-1000 mi)": 1000,
    "5. (1001-1500 mi)": 1500,
    "6. (1501-2500 mi)": 2500,
    "7. (2501+ mi)": None,
}
HAUL_BANDS = {
    "1. Short (<500 mi)": 500,
    "2. Medium (501-1000 mi)": 1000,
    "3. Long (1001-2000 mi)": 2000,
    "4. Very Long (>2000 mi)": None,
}


def is_number(value: Column) -> Column:
    """Return whether a floating-point value is neither null nor NaN."""
    return value.isNotNull() & ~isnan(value)


def is_delayed() -> Column:
    """Return 1 for an arrival over 15 minutes late, else 0. NaN counts as late, null as on time."""
    return expr(f"IF(arr_delay > {DELAY_MINUTES}, 1, 0)")


def dep_hour() -> Column:
    """Return the scheduled departure hour without validation: 2400 gives 24 and -5 gives -1."""
    return expr("CAST(floor(crs_dep_time / 100) AS INT)")


def dep_minute() -> Column:
    """Convert a valid scheduled departure time to minutes since midnight."""
    return expr("crs_dep_time DIV 100 * 60 + crs_dep_time % 100")


def time_bin(hour: Column, max_hour: int = 25) -> Column:
    """Bin an hour as 0 night, 1 morning, 2 afternoon, 3 evening; null outside 0 to ``max_hour``."""
    return when(hour.between(0, max_hour), least(floor(hour / 6), lit(3))).cast("int")


def route(separator: str = "-") -> Column:
    """Concatenate origin and destination; null if either is null."""
    return concat("origin", lit(separator), "dest")


def iso_weekday() -> Column:
    """Return the flight's ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return weekday("fl_date") + 1


def day_name(iso_day: Column) -> Column:
    """Return the three-letter English name of an ISO weekday, regardless of locale."""
    return element_at(lit(list(DAY_NAMES)), iso_day)


def month_start(column: str = "fl_date") -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(col(column).cast("date"), "month")


def distance_band(bands: Mapping[str, int | None] = DISTANCE_BANDS) -> Column:
    """Return the label of the first band whose upper bound the distance does not exceed."""
    distance = col("distance")
    return coalesce(
        *[
            when(
                (
                    distance.isNotNull()
                    if upper_bound is None
                    else distance <= upper_bound
                ),
                label,
            )
            for label, upper_bound in bands.items()
        ]
    )
