"""Delay and traffic trends over time."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    greatest,
    inline,
    least,
    lit,
    struct,
    unix_date,
    when,
    year,
    zeroifnull,
)

from blocktime.operators.categories import unpivot_features
from blocktime.operators.delay_rates import ReportSpec, count_delays
from blocktime.operators.joins import LookupTable, total_bytes
from blocktime.operators.ordering import (
    add_row_numbers_by_group,
    compute_range_bounds,
    with_running_totals,
)
from blocktime.session import materialize


def _report_group(report: ReportSpec) -> Column:
    """Return a flight's group in a single-label report, with its sort key (null if ranked)."""
    keys = report.key_columns()
    first_key = next(iter(keys))
    label = keys[report.labels[0] if report.labels else first_key].cast("string")
    sort_key = lit(None) if report.ranked else keys[first_key]
    return struct(
        lit(report.name).alias("report"),
        label.alias("group_label"),
        sort_key.try_cast("int").alias("place"),
    )


def decompose_yearly_change(
    flights: DataFrame, reports: Sequence[ReportSpec]
) -> DataFrame:
    """Decompose the year-over-year change in delay rate into traffic mix and rate effects.

    For each year and report, ``mix_effect`` and ``rate_effect`` sum to the change in the overall
    rate. Rows are returned in display order, numbered by ``report_order``.
    """
    groups = inline(array(*map(_report_group, reports)))
    exploded = flights.select(year("fl_date").alias("year"), "is_delayed", groups)
    keys = ["report", "group_label", "place"]
    counts = materialize(count_delays(exploded.groupBy("year", *keys)))

    def sum_year_over_year(
        df: DataFrame, by: Sequence[str], **measures: str
    ) -> DataFrame:
        """Sum each measure for every year and its preceding year."""
        sums = [
            expr(
                f"sum(IF(flight_year - year = {lag}, {measure}, 0)) AS {name}_{suffix}"
            )
            for name, measure in measures.items()
            for suffix, lag in (("before", 1), ("now", 0))
        ]
        year_pairs = df.withColumn(
            "flight_year", expr("explode(array(year, year + 1))")
        )
        return year_pairs.groupBy("flight_year", *by).agg(*sums)

    yearly_totals = sum_year_over_year(
        counts.filter(col("report") == reports[0].name), [], all="total_flights"
    )
    prev_rate = "coalesce(rate_before, rate_now)"
    current_rate = "coalesce(rate_now, rate_before)"
    effects = (
        sum_year_over_year(
            counts, keys, flights="total_flights", delayed="delayed_flights"
        )
        .join(yearly_totals.filter("all_before > 0 AND all_now > 0"), "flight_year")
        .selectExpr(
            "*",
            "try_divide(delayed_before, flights_before) AS rate_before",
            "try_divide(delayed_now, flights_now) AS rate_now",
            "flights_before / all_before AS share_before",
            "flights_now / all_now AS share_now",
            f"(share_now - share_before) * ({current_rate} + {prev_rate}) / 2 AS mix_effect",
            f"({current_rate} - {prev_rate}) * (share_now + share_before) / 2 AS rate_effect",
        )
    )
    is_ranked = col("report").isin([report.name for report in reports if report.ranked])
    sort_cols = [
        "place",
        when(is_ranked, col("rate_now")).desc_nulls_last(),
        "group_label",
    ]
    numbered, _ = add_row_numbers_by_group(
        effects, ["flight_year", "report"], sort_cols, "report_order"
    )
    return numbered.selectExpr(
        *("flight_year", "report", "group_label", "int(report_order)"),
        *(
            "flights_before",
            "flights_now",
            "rate_before",
            "rate_now",
            "mix_effect",
            "rate_effect",
        ),
    )


def with_recent_rates(
    flights: DataFrame, features: Sequence[str], days: int = 28
) -> DataFrame:
    """Add ``<feature>_flights`` and ``<feature>_delay_rate`` over the ``days`` before each flight.

    The rolling window runs over daily aggregates, so hub airports do not skew its size.
    """
    unpivoted = unpivot_features(flights, features, col("fl_date"), col("is_delayed"))
    date_window = Window.partitionBy("feature", "category").orderBy(
        unix_date("fl_date")
    )
    rolling_total, rolling_delayed = (
        F.sum(name).over(date_window.rangeBetween(-days, -1))
        for name in ("total_flights", "delayed_flights")
    )
    history = materialize(
        count_delays(unpivoted.groupBy("feature", "category", "fl_date")).select(
            *("feature", "category", "fl_date"),
            zeroifnull(rolling_total).alias("flights"),
            (rolling_delayed / rolling_total).alias("rate"),
        )
    )
    bytes_by_feature = dict(
        history.groupBy("feature").agg(total_bytes(history.drop("feature"))).collect()
    )
    for name in features:
        feature_history = history.filter(col("feature") == name).drop("feature")
        lookup_df = feature_history.toDF(
            name, "fl_date", f"{name}_flights", f"{name}_delay_rate"
        )
        flights = LookupTable(
            lookup_df, [name, "fl_date"], bytes_by_feature.get(name, 0)
        ).attach(flights)
    return flights


def _value_counts(
    baseline: DataFrame,
    planned: DataFrame,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
) -> DataFrame:
    """Count flights by ``month_start`` (null for the baseline), ``feature`` and value."""
    stack_rows = [f"'{name}', {name}, NULL" for name in categorical_cols]
    stack_rows += [f"'{name}', NULL, double({name})" for name in numeric_cols]
    stack_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (feature, category, number)"
    inputs = [(baseline, "date(NULL) AS month_start"), (planned, "month_start")]
    unpivoted = reduce(
        DataFrame.union, [df.selectExpr(month, stack_expr) for df, month in inputs]
    )
    return materialize(
        unpivoted.groupBy(*unpivoted.columns).agg(count("*").alias("flights"))
    )


def _categorical_drift(counts: DataFrame, baseline_total: Column) -> DataFrame:
    """Compute the total variation distance between the planned and baseline distributions.

    Positive and negative differences in share balance out, so only the positive ones are summed.
    """
    keys = ["month_start", "feature"]
    planned = counts.filter("month_start IS NOT NULL")
    baseline = counts.filter("month_start IS NULL").selectExpr(
        "feature", "category", "flights AS past"
    )
    share_diff = expr("flights / planned_flights") - zeroifnull("past") / baseline_total
    return (
        planned.join(
            planned.groupBy(*keys).agg(F.sum("flights").alias("planned_flights")), keys
        )
        .join(baseline, ["feature", "category"], "left")
        .groupBy(*keys, "planned_flights")
        .agg(F.sum(greatest(share_diff, lit(0))).alias("drift"))
    )


def _numeric_drift(counts: DataFrame, baseline_total: Column) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance between the planned and baseline distributions.

    The CDFs differ most at or just below a planned value, so only those points are compared.
    """
    keys = ["month_start", "feature"]
    bounds = compute_range_bounds(counts, "number")
    baseline_count = expr("sum(IF(month_start IS NULL, flights, 0)) AS past")
    baseline = counts.groupBy("feature", "number").agg(baseline_count)
    planned = counts.filter("month_start IS NOT NULL")
    cdf_diffs = [
        F.abs(
            expr(f"({planned_cumsum}) / total_flights")
            - expr(baseline_cumsum) / baseline_total
        )
        for planned_cumsum, baseline_cumsum in [
            ("running_flights", "running_past"),
            ("running_flights - flights", "running_past - past"),
        ]
    ]
    return (
        with_running_totals(planned, "number", bounds, ["flights"], keys)
        .join(
            with_running_totals(baseline, "number", bounds, ["past"], ["feature"]),
            ["feature", "number"],
        )
        .groupBy(*keys, col("total_flights").alias("planned_flights"))
        .agg(F.max(greatest(*cdf_diffs)).alias("drift"))
    )


def drift_by_month(
    baseline: DataFrame,
    planned: DataFrame,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
) -> DataFrame:
    """Compute feature drift per planned month, from 0 to 1, or null if the baseline is empty.

    Uses total variation distance for ``categorical_cols`` and Kolmogorov-Smirnov distance for
    ``numeric_cols``. Both are exact and computed from a single scan of each table.
    """
    counts = _value_counts(baseline, planned, categorical_cols, numeric_cols)
    num_values = counts.filter("month_start IS NULL").agg(F.sum("flights")).first()[0]
    baseline_total = lit(
        num_values and num_values // (len(categorical_cols) + len(numeric_cols))
    )
    drift_df = _categorical_drift(
        counts.filter("category IS NOT NULL"), baseline_total
    ).unionByName(_numeric_drift(counts.filter("number IS NOT NULL"), baseline_total))
    return drift_df.withColumn(
        "drift", when(baseline_total.isNotNull(), least("drift", lit(1.0)))
    )
