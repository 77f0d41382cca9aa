"""Named validation rules.

A rule is an SQL predicate on a raw record. A record passes only if the predicate is true, so
a null fails every rule that references it. Spark orders NaN above all numbers, so a rule
with only a lower bound has to exclude NaN explicitly.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce, expr, lit, when

Rules = Mapping[str, str]

_MILES_PER_HOUR = "try_divide(distance, crs_elapsed_time / 60)"

OPERATED: Rules = {
    "not_cancelled": "cancelled = 0",
    "not_diverted": "diverted = 0",
}

# Rules that can be checked before departure.
SCHEDULE: Rules = {
    "dep_time": "crs_dep_time >= 0 AND crs_dep_time <= 2359 AND crs_dep_time % 100 < 60",
    "arr_time": "crs_arr_time >= 0 AND crs_arr_time <= 2359 AND crs_arr_time % 100 < 60",
    "distance": "distance > 10 AND distance < 10000",
    "elapsed": "crs_elapsed_time > 10 AND NOT isnan(crs_elapsed_time)",
    "speed": f"{_MILES_PER_HOUR} > 50 AND {_MILES_PER_HOUR} < 700",
    "endpoints": "origin <> dest",
    "names": "airline <> '' AND origin <> '' AND dest <> ''",
    "date": "fl_date IS NOT NULL",
}

STRICT: Rules = {**OPERATED, **SCHEDULE}

LENIENT: Rules = {
    **OPERATED,
    "dep_time_range": "crs_dep_time >= 0 AND crs_dep_time <= 2359",
    "min_distance": "distance > 10 AND NOT isnan(distance)",
    "elapsed": SCHEDULE["elapsed"],
    "endpoints": SCHEDULE["endpoints"],
    "has_airline": "airline IS NOT NULL",
}

BASELINE: Rules = {**LENIENT, "max_speed": f"{_MILES_PER_HOUR} < 700"}

COMPLETE: Rules = {
    **OPERATED,
    "date": SCHEDULE["date"],
    "has_names": "airline IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL",
    "has_dep_time": "crs_dep_time IS NOT NULL",
    "has_elapsed": "crs_elapsed_time IS NOT NULL AND NOT isnan(crs_elapsed_time)",
    "has_distance": "distance IS NOT NULL AND NOT isnan(distance)",
}


def combine_rules(rules: Rules) -> Column:
    """Combine all rules into one filter that supports predicate pushdown. It may be null."""
    return expr(" AND ".join(f"({rule})" for rule in rules.values()))


def passes_rules(rules: Rules) -> Column:
    """Return whether the record passes all rules; never null."""
    return coalesce(combine_rules(rules), lit(False))


def fails_rule(rule: str) -> Column:
    """Return whether the record fails the given rule; never null."""
    return expr(f"({rule}) IS NOT TRUE")


def failed_rules(rules: Rules) -> Column:
    """Return the names of all rules that the record fails, in rule order."""
    return array_compact(
        array(*[when(fails_rule(rule), name) for name, rule in rules.items()])
    )
