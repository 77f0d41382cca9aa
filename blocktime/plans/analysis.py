"""End-to-end analysis jobs, each producing six delay reports."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql.functions import col, lit, row_number

from blocktime.operators import delay_rates, features, trends
from blocktime.operators.cleaning import STRICT
from blocktime.operators.delay_rates import ReportSpec
from blocktime.plans import benchmark
from blocktime.plans.ingest import ingest_csv
from blocktime.sources.datasets import read_flights
from blocktime.sources.output import Output, log_preview

CLEAN_VIEW = "clean_flights"

ANALYSIS_REPORTS = (
    delay_rates.WEEKDAY,
    delay_rates.WORST_ROUTES,
    delay_rates.DISTANCE,
    delay_rates.WORST_ORIGINS,
    delay_rates.AIRLINE,
    delay_rates.HOUR,
)
EXPLORATION_REPORTS = (
    delay_rates.WORST_ORIGINS,
    delay_rates.AIRLINE,
    delay_rates.HOUR,
    delay_rates.WEEKDAY,
    delay_rates.HAUL,
    delay_rates.AIRLINE_HOUR,
)


def _run_reports(
    raw_df: DataFrame, reports: Sequence[ReportSpec], out: Output
) -> dict[str, DataFrame]:
    """Compute ``reports``, which must include the hourly report, and record validation counts."""
    observation = Observation()
    clean_df = STRICT.clean(raw_df.observe(observation, *STRICT.counts()))
    results = delay_rates.compute_reports(clean_df, reports)
    # With no clean flights, Spark prunes the scan from the final plan and the observed metrics are lost.
    has_metrics = not results[delay_rates.HOUR.name].isEmpty()
    out.report(
        **(
            observation.get
            if has_metrics
            else raw_df.agg(*STRICT.counts()).first().asDict()
        )
    )
    return results


def _union_reports(
    reports: Sequence[ReportSpec], results: Mapping[str, DataFrame], *kept: str
) -> DataFrame:
    """Union reports with different grouping keys, identifying each group by up to two string labels."""
    report_dfs = []
    for report in reports:
        label, sub_label, *_ = [*map(col, report.labels or report.keys), lit("")]
        report_dfs.append(
            results[report.name].select(
                lit(report.name).alias("report"),
                label.cast("string").alias("group_label"),
                sub_label.cast("string").alias("sub_label"),
                *kept,
                "total_flights",
                "delay_rate",
            )
        )
    return reduce(DataFrame.unionByName, report_dfs)


def _with_report_order(report: ReportSpec, df: DataFrame) -> DataFrame:
    """Add ``report_order``: by rank for ranked reports, by key for the rest (at most 24 rows each)."""
    key_order = row_number().over(Window.orderBy(*report.keys))
    return df.withColumn(
        "report_order", col("delay_rank") if report.ranked else key_order
    )


def flight_analysis_run(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Ingest and validate CSV files, write six delay reports, run the benchmark and encode categories.

    The CSV files are parsed once; later steps read the stored records. Each table is overwritten,
    so the job is safe to rerun after an interruption. Returns the union of the six reports.
    """
    out = Output(spark, output)
    raw_df = ingest_csv(spark, source, out.folder).withColumnRenamed(
        "line_id", "flight_id"
    )

    results = _run_reports(raw_df, ANALYSIS_REPORTS, out)
    written_tables = out.write_all(
        **{
            f"delay_by_{report.name}": _with_report_order(report, results[report.name])
            for report in ANALYSIS_REPORTS
        }
    )
    out.write("benchmark", benchmark.time_tasks(raw_df))
    encoded_df, dictionary = features.encode_categories(STRICT.clean(raw_df))
    out.write_all(encoded_flights=encoded_df, category_levels=dictionary.levels)

    report_dfs = {
        report.name: written_tables[f"delay_by_{report.name}"]
        for report in ANALYSIS_REPORTS
    }
    return _union_reports(ANALYSIS_REPORTS, report_dfs, "report_order").drop(
        "sub_label"
    )


def exploration_report(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute the six exploratory reports in a single pass over the flights.

    Registers the clean flights as the temporary view ``clean_flights``. Also writes
    ``airline_hour_matrix`` and times a simple aggregation.
    """
    out = Output(spark, output)
    raw_df = read_flights(spark, source)
    STRICT.clean(raw_df).createOrReplaceTempView(CLEAN_VIEW)

    results = _run_reports(raw_df, EXPLORATION_REPORTS, out)
    out.write("airline_hour_matrix", delay_rates.pivot_by_hour(results["airline_hour"]))
    _, seconds = benchmark.time_task(benchmark.TASKS["departures_by_origin"], raw_df)
    out.report(departures_by_origin_seconds=seconds)
    return _union_reports(EXPLORATION_REPORTS, results)


def yearly_delay_change(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Decompose the year-over-year change in delay rate into traffic mix and rate effects.

    Writes and previews ``yearly_change_by_<report>`` in display order for weekday, hour, distance,
    airline, origin and route, including all groups. Returns the six reports in one DataFrame.
    """
    changes = trends.decompose_yearly_change(
        STRICT.clean(read_flights(spark, source)), ANALYSIS_REPORTS
    )
    report_dfs = {
        f"yearly_change_by_{report.name}": changes.filter(col("report") == report.name)
        for report in ANALYSIS_REPORTS
    }
    sorted_dfs = {
        name: df.orderBy("flight_year", "report_order")
        for name, df in report_dfs.items()
    }
    Output(spark, output).write_all(**sorted_dfs)
    for name, df in sorted_dfs.items():
        log_preview(name, df)
    return changes
