"""Locate and read a job's input tables.

A ``source`` is a directory. It holds each table as ``<name>.parquet`` (a file or a directory), or
as ``<name>`` if another job wrote it there. Flights can also be read from the output directory of
``ingest_csv``, or directly from a CSV file or a directory of CSV files.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from blocktime import schema
from blocktime.operators import csv_records
from blocktime.operators.csv_records import CsvFiles
from blocktime.sources import files
from blocktime.sources.csv_files import READ_OPTIONS, hidden_files, read_csv_files
from blocktime.sources.tables import Table

log = logging.getLogger("blocktime")


class MissingInputError(FileNotFoundError):
    """Raised when the source does not contain a required table."""

    def __init__(self, source: str, name: str):
        super().__init__(
            f"No {name} found at {source}. Load the data first or check the path."
        )


def _find_table(spark: SparkSession, source: str, name: str) -> DataFrame | None:
    parquet_path = f"{source}/{name}.parquet"
    if files.exists(spark, parquet_path):
        return spark.read.schema(schema.TABLES[name]).parquet(parquet_path)
    table = Table(spark, f"{source}/{name}", schema.TABLES[name])
    return table.read() if table.exists() else None


def _require_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    df = _find_table(spark, source, name)
    if df is None:
        raise MissingInputError(source, name)
    return df


def is_csv_source(spark: SparkSession, source: str) -> bool:
    """Return whether the source exists and has no known tables, so its files are treated as CSV."""
    table_glob = f"{source}/{{{','.join(schema.TABLES)}}}"
    patterns = (f"{table_glob}.parquet", f"{table_glob}/_commits")
    return files.exists(spark, source) and not any(
        files.exists(spark, pattern) for pattern in patterns
    )


def _require_csv_files(spark: SparkSession, source: str, name: str) -> CsvFiles:
    if not is_csv_source(spark, source):
        raise MissingInputError(source, name)
    hidden = hidden_files(spark, source)
    if hidden:
        log.warning(
            "Left out %d hidden files or folders, such as %s", len(hidden), hidden[0]
        )
    if (
        files.is_file(spark, source)
        or spark.read.options(**READ_OPTIONS).text(source).inputFiles()
    ):
        return read_csv_files(spark, source)._replace(hidden_files=hidden)
    raise MissingInputError(source, name)


def read_flights(spark: SparkSession, source: str) -> DataFrame:
    """Read the reported flights, typed but not validated."""
    flights = _find_table(spark, source, "flights")
    if flights is not None:
        return flights
    parsed_df = _find_table(spark, source, "parsed_lines")
    if parsed_df is None:
        records = csv_records.read_records(_require_csv_files(spark, source, "flights"))
        return records.withColumnRenamed("line_id", "flight_id")
    return csv_records.to_raw_flights(parsed_df)


def read_deliveries(spark: SparkSession, source: str) -> CsvFiles:
    """Read the input CSV files as numbered text lines."""
    lines = _find_table(spark, source, "flight_csv_lines")
    return (
        _require_csv_files(spark, source, "CSV files")
        if lines is None
        else CsvFiles.of(lines)
    )


def read_updates(spark: SparkSession, source: str) -> DataFrame:
    """Read the update messages, each of which upserts one full flight record."""
    return _require_table(spark, source, "flight_updates")


def read_timetable(spark: SparkSession, source: str) -> DataFrame:
    """Read the upcoming scheduled flights."""
    return _require_table(spark, source, "upcoming_flights")


def read_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Read the log of classifier scores on held-out flights."""
    return _require_table(spark, source, "model_predictions")
