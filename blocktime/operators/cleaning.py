"""Validate and label raw flights using cleaning profiles of varying strictness."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if, dayofweek, month

from blocktime.functions import flight, rules
from blocktime.functions.rules import Rules

# Columns that can be derived from a raw record on demand.
DERIVED_COLUMNS: dict[str, Callable[[], Column]] = {
    "is_delayed": flight.is_delayed,
    "route": flight.route,
    "dep_hour": flight.dep_hour,
    "dep_minute": flight.dep_minute,
    "time_bin": lambda: flight.time_bin(flight.dep_hour()),
    "month_start": flight.month_start,
    "month_num": lambda: month("fl_date"),
    "day_of_week": lambda: dayofweek("fl_date"),
}


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select raw and derived columns by name."""
    derived_cols = {
        name: DERIVED_COLUMNS[name]() for name in columns if name in DERIVED_COLUMNS
    }
    return df.withColumns(derived_cols).select(*columns)


@dataclass(frozen=True)
class CleaningProfile:
    """A named set of validation rules and output columns."""

    name: str
    rules: Rules
    columns: tuple[str, ...]

    def clean(self, df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
        """Return valid batch or streaming records, selecting ``columns`` or the profile's defaults."""
        return select_columns(
            df.filter(rules.combine_rules(self.rules)), columns or self.columns
        )

    def rejected(self, df: DataFrame) -> DataFrame:
        """Return the raw records that ``clean`` drops, with a ``failed_rules`` column added."""
        invalid_df = df.filter(~rules.passes_rules(self.rules))
        return invalid_df.withColumn("failed_rules", rules.failed_rules(self.rules))

    def counts(self) -> list[Column]:
        """Return aggregate expressions that count raw, operated and clean flights."""
        return [
            count("*").alias("raw_flights"),
            count_if(rules.passes_rules(rules.OPERATED)).alias("operated_flights"),
            count_if(rules.passes_rules(self.rules)).alias("clean_flights"),
        ]

    def with_rules(self, **extra_rules: str) -> Self:
        """Return a copy of the profile with additional rules, given as named SQL predicates."""
        return replace(self, rules={**self.rules, **extra_rules})

    def with_known_delay(self) -> Self:
        """Return a copy that drops flights missing an arrival delay instead of using a default label."""
        return self.with_rules(
            known_delay="arr_delay IS NOT NULL AND NOT isnan(arr_delay)"
        )


_NAME_COLUMNS = ("airline", "origin", "dest")
_LENGTH_COLUMNS = ("crs_elapsed_time", "distance")

# All profiles exclude the actual departure time and departure delay to prevent target leakage.
OPERATED = CleaningProfile(
    "operated",
    rules.OPERATED,
    ("flight_id", "fl_date", "fl_number", *_NAME_COLUMNS)
    + ("crs_dep_time", "crs_arr_time", *_LENGTH_COLUMNS, "arr_delay"),
)
STRICT = CleaningProfile(
    "strict",
    rules.STRICT,
    (
        "flight_id",
        "fl_date",
        *_NAME_COLUMNS,
        "route",
        "dep_hour",
        "crs_arr_time",
        *_LENGTH_COLUMNS,
        "is_delayed",
    ),
)
BASELINE = CleaningProfile(
    "baseline",
    rules.BASELINE,
    ("flight_id", *_NAME_COLUMNS, "dep_hour", *_LENGTH_COLUMNS, "is_delayed"),
)
LENIENT = CleaningProfile("lenient", rules.LENIENT, BASELINE.columns)
SEASONAL = CleaningProfile(
    "seasonal",
    rules.COMPLETE,
    ("flight_id", *_NAME_COLUMNS, "route", "month_num", "day_of_week", "dep_hour")
    + (*_LENGTH_COLUMNS, "is_delayed"),
)
PROFILES = (STRICT, BASELINE, LENIENT, SEASONAL)

# The seasonal profile, restricted to departure hours that map to a time bin (0 to 25).
SEASONAL_BINNED = SEASONAL.with_rules(
    has_time_bin="crs_dep_time >= 0 AND crs_dep_time < 2600"
)

# Validates timetable rows with the subset of strict rules that can be checked before departure.
PLANNED = CleaningProfile(
    "planned",
    rules.SCHEDULE,
    ("month_start", *_NAME_COLUMNS, "route", "dep_hour", *_LENGTH_COLUMNS),
)
