"""Jobs for ingesting CSV files, auditing the loaded data, and exporting flights as CSV."""

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from blocktime.operators import csv_records, quality
from blocktime.sources import csv_export
from blocktime.sources.csv_files import read_csv_files
from blocktime.sources.datasets import read_deliveries, read_flights
from blocktime.sources.output import Output, log_preview


def ingest_csv(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load CSV files with differing schemas into one typed flight table.

    Writes ``parsed_lines``, whose ``status=loaded`` partition holds the typed records, so other
    jobs can use the output directory as a source. Malformed lines are quarantined in
    ``malformed_lines`` with file, line number and reason. Reruns are idempotent because both
    tables are fully overwritten.
    """
    out = Output(spark, output)
    deliveries = read_deliveries(spark, source)
    parsed = out.write(
        "parsed_lines", csv_records.parse_lines(deliveries), partition_by=["status"]
    )
    out.write("malformed_lines", csv_records.filter_malformed(parsed))
    flights = csv_records.to_raw_flights(parsed)
    lines_by_status = dict(parsed.groupBy("status").count().collect())
    out.report(
        schema=flights.schema.simpleString(),
        lines=lines_by_status,
        hidden_files=deliveries.hidden_files,
    )
    log_preview("first flights", flights, 5)
    return flights.withColumnRenamed("flight_id", "line_id")


def csv_file_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report each file's missing and extra columns, and how many of its lines load."""
    return csv_records.audit_files(read_deliveries(spark, source))


def infer_csv_schema(spark: SparkSession, source: str) -> DataFrame:
    """Infer each file's schema to find numeric columns that an invalid value widens to string."""
    return csv_records.infer_schemas(read_deliveries(spark, source))


def column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile each raw flight column: type, missing values, distinct values and range."""
    return quality.profile_columns(read_flights(spark, source))


def export_flights_csv(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export all flights as monthly CSV files and return the rows read back from them.

    The files go to a new directory under ``monthly_csv``, whose path is reported. Unexportable
    rows go to ``set_aside``. The job fails if the written and read-back row counts differ. The
    files are parsed once, into the returned ``read_back`` table. Rows are counted during the
    write, and the flights are scanned a second time only if some are unexportable.
    """
    out = Output(spark, output)
    flights = read_flights(spark, source)
    write_metrics = Observation()
    write_csv = partial(csv_export.write_monthly_files, flights, counts=write_metrics)
    export_dir = out.table("monthly_csv").replace_with(write_csv)
    unexportable = csv_export.find_unexportable_rows(flights)
    # Write the table even when it is empty, to overwrite rows from a previous run.
    out.write(
        "set_aside",
        unexportable if write_metrics.get["set_aside"] else unexportable.limit(0),
    )

    column_types = {field.name: field.dataType for field in flights.schema}
    records = csv_records.read_records(read_csv_files(spark, export_dir), column_types)
    read_metrics = Observation()
    observed = records.drop("line_id").observe(
        read_metrics, count("*").alias("read_back")
    )
    read_back = out.write("read_back", observed)
    row_counts = {**write_metrics.get, **read_metrics.get}
    out.report(csv_folder=export_dir, rows=row_counts)
    if row_counts["read_back"] != row_counts["written"]:
        raise RuntimeError(f"The export at {export_dir} does not add up: {row_counts}")
    return read_back
