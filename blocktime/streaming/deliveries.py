"""Streaming ingestion of CSV files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, when

from blocktime.functions import flight, rules
from blocktime.operators import csv_records
from blocktime.operators.cleaning import STRICT
from blocktime.operators.csv_records import CsvFiles
from blocktime.operators.joins import build_key_filter
from blocktime.session import cached, run_concurrently
from blocktime.sources import csv_files
from blocktime.sources.datasets import MissingInputError, is_csv_source, read_deliveries
from blocktime.sources.output import Output
from blocktime.streaming.runner import (
    has_table,
    read_stream,
    run_stream,
    create_stream_reader,
)

# Flights are identified by file name and line number, which do not depend on the micro-batch.
CLEAN_COLUMNS = (
    "file_name",
    "line_no",
    *[name for name in STRICT.columns if name != "flight_id"],
)
FILE_COUNTS_SCHEMA = (
    "file_name string, loaded_records bigint, clean_flights bigint, delayed_flights bigint, "
    "first_date date, last_date date"
)


def _count_by_file(records: DataFrame) -> DataFrame:
    is_clean = rules.passes_rules(STRICT.rules)
    clean_date = when(is_clean, col("fl_date"))
    return records.groupBy("file_name").agg(
        count("*").alias("loaded_records"),
        count_if(is_clean).alias("clean_flights"),
        count_if(is_clean & (flight.is_delayed() == 1)).alias("delayed_flights"),
        F.min(clean_date).alias("first_date"),
        F.max(clean_date).alias("last_date"),
    )


def _with_headers(lines: DataFrame, source: str) -> CsvFiles:
    """Pair lines with their headers, using the full table for files that span micro-batches."""
    headers = CsvFiles.of(lines).headers
    files = lines.groupBy("file_name").agg(
        bool_or(col("line_no") == 1).alias("has_header")
    )
    with cached(files.filter("NOT has_header")) as headerless_files:
        if not headerless_files.isEmpty():
            all_headers = read_deliveries(lines.sparkSession, source).headers
            headers = headers.union(
                build_key_filter(headerless_files, ["file_name"])(all_headers)
            )
    return CsvFiles(lines, headers)


def stream_csv_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest and validate each CSV file exactly once as it arrives, and count its records.

    ``source`` is either a landing directory for CSV files or a directory with the table of their
    lines. In both cases, files must appear atomically. Appends to ``clean_flights``,
    ``malformed_lines`` and ``file_counts``, and reports skipped files as ``hidden_files``.
    """
    out = Output(spark, output)
    clean_table = out.table("clean_flights")
    malformed_table = out.table("malformed_lines")
    counts_table = out.table("file_counts", FILE_COUNTS_SCHEMA)

    def write_batch(csv_batch: CsvFiles, batch_id: int) -> None:
        with cached(csv_records.parse_lines(csv_batch)) as parsed_df:
            records = csv_records.filter_loaded(parsed_df)
            appends = [
                partial(
                    clean_table.append, STRICT.clean(records, CLEAN_COLUMNS), batch_id
                ),
                partial(
                    malformed_table.append,
                    csv_records.filter_malformed(parsed_df),
                    batch_id,
                ),
                partial(counts_table.append, _count_by_file(records), batch_id),
            ]
            run_concurrently(spark, appends)

    def write_lines_batch(lines: DataFrame, batch_id: int) -> None:
        write_batch(_with_headers(lines, source), batch_id)

    def write_text_batch(text_df: DataFrame, batch_id: int) -> None:
        with cached(csv_files.with_split_position(text_df)) as positioned_df:
            write_batch(csv_files.add_line_numbers(positioned_df), batch_id)

    if has_table(spark, source, "flight_csv_lines"):
        run_stream(
            read_stream(spark, source, "flight_csv_lines"),
            write_lines_batch,
            out,
            interval,
        )
    elif is_csv_source(spark, source):
        out.report(hidden_files=csv_files.hidden_files(spark, source))
        text_df = (
            create_stream_reader(spark).options(**csv_files.READ_OPTIONS).text(source)
        )
        run_stream(
            csv_files.with_split_metadata(text_df), write_text_batch, out, interval
        )
    else:
        raise MissingInputError(source, "CSV files")
    count_columns = ("loaded_records", "clean_flights", "delayed_flights")
    sums = [F.sum(name).alias(name) for name in count_columns]
    date_range = [
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    ]
    return counts_table.read().groupBy("file_name").agg(*sums, *date_range)
