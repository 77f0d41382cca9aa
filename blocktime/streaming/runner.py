"""Helpers for reading input tables as streams and writing streams to tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from blocktime import schema
from blocktime.session import (
    BATCH_BYTES,
    SHUFFLE_PARTITIONS_KEY,
    is_local,
    get_shuffle_partitions,
    with_default,
)
from blocktime.sources import files
from blocktime.sources.datasets import MissingInputError
from blocktime.sources.output import Output

# By default Spark ignores files over a week older than the newest one, which would skip backfills.
MAX_FILE_AGE = "36500d"


def create_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a reader that picks up new files of any age, in size-limited micro-batches."""
    options = {"maxFileAge": MAX_FILE_AGE, "maxBytesPerTrigger": BATCH_BYTES.of(spark)}
    return spark.readStream.options(**options)


def has_table(spark: SparkSession, source: str, name: str) -> bool:
    """Return whether the source contains ``<name>.parquet``."""
    return files.exists(spark, f"{source}/{name}.parquet")


def read_stream(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` as a file stream."""
    if not has_table(spark, source, name):
        raise MissingInputError(source, name)
    # Using a glob pattern allows the path to be either a single file or a directory.
    return (
        create_stream_reader(spark)
        .schema(schema.TABLES[name])
        .parquet(f"{source}/{{{name}.parquet}}")
    )


def run_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output: Output,
    interval: str | None = None,
) -> None:
    """Call ``write_batch`` with each micro-batch's new and updated rows and its batch id.

    Returns once all available data is written. With an ``interval`` such as "5 minutes", it keeps
    polling for new data. On restart, Spark replays the unfinished batch with the same batch id, so
    tables that use the id as their version receive every row exactly once.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    # The partition count is fixed when a stream starts, and each one writes state files per batch.
    # Local mode needs only one partition per core, but a cluster may still scale out.
    spark = output.spark
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = num_cores if is_local(spark) else get_shuffle_partitions(spark)
    with with_default(spark, SHUFFLE_PARTITIONS_KEY, num_partitions):
        query = (
            stream_df.writeStream.foreachBatch(write_batch)
            .outputMode("update")
            .option("checkpointLocation", output.path("checkpoint"))
            .trigger(**trigger)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
