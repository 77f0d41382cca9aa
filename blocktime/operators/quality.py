"""Data quality reports on raw flights. Each report reads its input once."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    inline,
    isnan,
    lit,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import DataType, NumericType, StringType

from blocktime.functions import flight, rules
from blocktime.functions.counts import count_where
from blocktime.functions.rules import Rules
from blocktime.operators.cleaning import PROFILES, STRICT, CleaningProfile
from blocktime.sources.literals import create_literal_df


def validation_funnel(flights: DataFrame, rule_set: Rules = rules.STRICT) -> DataFrame:
    """For each rule, count the rows that fail it, fail it first, and remain after it."""
    # Bit n is set if the row fails rule n, so the table aggregates to a few distinct bitmasks.
    failure_mask = sum(
        rules.fails_rule(rule).cast("bigint") * (1 << bit)
        for bit, rule in enumerate(rule_set.values())
    )
    mask_counts = flights.groupBy(failure_mask.alias("failures")).count()

    def count_matching(mask: int, value: int) -> Column:
        return count_where(f"failures & {mask} = {value}", "count")

    steps = []
    for bit, name in enumerate(rule_set):
        rule_mask = 1 << bit
        cumulative_mask = (2 << bit) - 1
        steps.append(
            struct(
                lit(bit + 1).alias("rule_no"),
                lit(name).alias("rule_name"),
                count_matching(rule_mask, rule_mask).alias("failing_rows"),
                count_matching(cumulative_mask, rule_mask).alias("removed_rows"),
                count_matching(cumulative_mask, 0).alias("remaining_rows"),
            )
        )
    return mask_counts.agg(array(*steps).alias("steps")).select(inline("steps"))


def compare_profiles(
    flights: DataFrame, profiles: Sequence[CleaningProfile] = PROFILES
) -> DataFrame:
    """Report each profile's kept and dropped counts, delay rate and extra rows versus ``STRICT``."""
    outcome_counts = flights.groupBy(
        flight.is_delayed().alias("is_delayed"),
        rules.passes_rules(STRICT.rules).alias("is_strict"),
        *[
            rules.passes_rules(profile.rules).alias(f"kept_{n}")
            for n, profile in enumerate(profiles)
        ],
    ).count()

    count_matching = partial(count_where, flights_per_row="count")
    summaries = []
    for n, profile in enumerate(profiles):
        kept_count = count_matching(f"kept_{n}")
        delayed_count = count_matching(f"kept_{n} AND is_delayed = 1")
        summaries.append(
            struct(
                lit(profile.name).alias("profile"),
                kept_count.alias("kept_flights"),
                count_matching(f"NOT kept_{n}").alias("dropped_flights"),
                delayed_count.alias("delayed_flights"),
                try_divide(delayed_count, kept_count).alias("delay_rate"),
                count_matching(f"kept_{n} AND NOT is_strict").alias("beyond_strict"),
            )
        )
    return outcome_counts.agg(array(*summaries).alias("profiles")).select(
        inline("profiles")
    )


def audit_missing_delays(flights: DataFrame) -> DataFrame:
    """Compute each airline's delay rate on clean flights, including and excluding missing delays."""
    delay = col("arr_delay")
    return (
        STRICT.clean(flights, ["airline", "arr_delay", "is_delayed"])
        .groupBy("airline")
        .agg(
            count("*").alias("total_flights"),
            count_if(delay.isNull()).alias("null_delays"),
            count_if(isnan(delay)).alias("nan_delays"),
            avg("is_delayed").alias("delay_rate"),
            avg(when(flight.is_number(delay), col("is_delayed"))).alias(
                "known_delay_rate"
            ),
        )
    )


def quality_by_airline_month(flights: DataFrame) -> DataFrame:
    """Count non-operated, invalid and clean flights per airline and month."""
    return (
        flights.groupBy("airline", flight.month_start().alias("month_start"))
        .agg(
            count("*").alias("raw_flights"),
            count_if(~rules.passes_rules(rules.OPERATED)).alias("not_operated"),
            count_if(rules.passes_rules(rules.STRICT)).alias("clean_flights"),
        )
        .selectExpr(
            "airline",
            "month_start",
            "raw_flights",
            "not_operated",
            "raw_flights - not_operated - clean_flights AS invalid_flights",
            "clean_flights",
            "clean_flights / raw_flights AS clean_share",
        )
    )


def _profile_columns_of_type(df: DataFrame, data_type: DataType) -> DataFrame:
    """Compute statistics for all columns of ``data_type`` from their value counts."""
    column_names = [field.name for field in df.schema if field.dataType == data_type]
    unpivoted = df.unpivot([], column_names, "column_name", "value")
    value_counts = unpivoted.groupBy("column_name", "value").count()
    numeric_value = (
        "double(value)" if isinstance(data_type, NumericType) else "double(NULL)"
    )
    is_empty = "value = ''" if isinstance(data_type, StringType) else "false"
    return value_counts.groupBy("column_name").agg(
        F.sum("count").alias("total_rows"),
        count_where("value IS NULL", "count").alias("null_rows"),
        count_where(f"isnan({numeric_value})", "count").alias("nan_rows"),
        count_where(is_empty, "count").alias("empty_rows"),
        count_where(f"value IS NOT NULL AND NOT isnan({numeric_value})").alias(
            "distinct_values"
        ),
        expr(f"min(nanvl({numeric_value}, NULL)) AS min_value"),
        expr(f"max(nanvl({numeric_value}, NULL)) AS max_value"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column of a flat table: type, missing values, exact distinct count and range.

    Runs one scan per data type. The scans read disjoint columns, so no value is read twice.
    """
    data_types = dict.fromkeys(field.dataType for field in df.schema)
    stats = reduce(
        DataFrame.union, [_profile_columns_of_type(df, dtype) for dtype in data_types]
    )
    column_types = create_literal_df(
        df.sparkSession, df.dtypes, "column_name string, data_type string"
    )
    count_cols = [
        "total_rows",
        "null_rows",
        "nan_rows",
        "empty_rows",
        "distinct_values",
    ]
    return column_types.join(stats, "column_name", "left").fillna(0, count_cols)
