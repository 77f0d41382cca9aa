"""Read CSV files as a DataFrame of numbered lines.

Every file under a directory is treated as CSV input, regardless of its extension. By Spark's
convention, names that begin with ``_`` or ``.`` mark in-progress files: these are skipped, and
``hidden_files`` lists them. A file passed by its explicit path is always read.
"""

from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, min_by, monotonically_increasing_id

from blocktime.operators.csv_records import CsvFiles
from blocktime.operators.joins import LookupTable
from blocktime.session import materialize, new_scratch_path
from blocktime.sources import files

READ_OPTIONS = {"recursiveFileLookup": "true"}
# Glob pattern for the file names that Spark skips.
HIDDEN_FILE_GLOB = "{[_.]*,*._COPYING_}"
MIN_SCAN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"

SPLIT_COLUMNS = ["file_name", "split_start", "split_length"]


def _is_hidden(path: str) -> bool:
    name = path.rpartition("/")[2]
    return (
        name[0] == "."
        or (name[0] == "_" and "=" not in name)
        or name.endswith("._COPYING_")
    )


def hidden_files(spark: SparkSession, folder: str) -> list[str]:
    """List the paths Spark skips under a directory, excluding ``_SUCCESS`` and checksum files."""
    level_globs = (folder + "/*" * depth for depth in count())
    non_empty_levels = takewhile(
        lambda level: files.exists(spark, f"{level}/*"), level_globs
    )
    candidates = [
        path
        for level in non_empty_levels
        for path in files.glob_paths(spark, f"{level}/{HIDDEN_FILE_GLOB}")
    ]
    return [
        path
        for path in candidates
        if _is_hidden(path) and not path.endswith(("/_SUCCESS", ".crc"))
    ]


def with_split_metadata(text_df: DataFrame) -> DataFrame:
    """Add each line's source file and input split to a batch or streaming text scan."""
    return text_df.selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split_start",
        "_metadata.file_block_length AS split_length",
        "value AS line_text",
    )


def with_split_position(text_df: DataFrame) -> DataFrame:
    """Add a ``position``, consecutive within each split, to ``with_split_metadata`` output."""
    return text_df.withColumn("position", monotonically_increasing_id())


def add_line_numbers(positioned_df: DataFrame) -> CsvFiles:
    """Add ``line_no`` and a unique ``line_id`` to ``with_split_position`` output.

    The first scan only counts the lines per split and extracts the headers. The text is neither
    materialized nor shuffled, and large files stay split across tasks. Later scans must produce the
    same splits, and fail otherwise. The windows hold one row per split, a list that Spark already
    collects to plan the scan.
    """
    file_window = Window.partitionBy("file_name").orderBy("split_start")
    splits = materialize(
        positioned_df.groupBy(*SPLIT_COLUMNS).agg(
            F.min("position").alias("first_position"),
            F.max("position").alias("last_position"),
            F.sum(F.count("*")).over(file_window).alias("last_line_no"),
            F.sum(F.count("*"))
            .over(Window.orderBy(*SPLIT_COLUMNS))
            .alias("last_line_id"),
            min_by("line_text", "position").alias("header"),
            # A collection aggregate makes Spark use hash aggregation instead of sorting the text.
            collect_set("split_start").alias("starts"),
        )
    )
    offset_from_end = """IF(position BETWEEN first_position AND last_position, last_position - position,
                   raise_error('The splits of ' || file_name || ' changed between two scans.'))"""
    lines = (
        LookupTable.measure(splits.drop("header", "starts"), SPLIT_COLUMNS)
        .attach(positioned_df)
        .selectExpr(
            f"last_line_id - {offset_from_end} AS line_id",
            "file_name",
            f"last_line_no - {offset_from_end} AS line_no",
            "line_text",
        )
    )
    return CsvFiles(
        lines, splits.filter("split_start = 0").select("file_name", "header")
    )


def read_csv_files(spark: SparkSession, location: str) -> CsvFiles:
    """Read a CSV file, or all files under a directory, as numbered lines."""
    # The default depends on the executor count, so two scans could produce different splits.
    if spark.conf.get(MIN_SCAN_PARTITIONS_KEY, None) is None:
        spark.conf.set(MIN_SCAN_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    if files.is_file(spark, location) and _is_hidden(location):
        name = location.rpartition("/")[2].removesuffix("._COPYING_")
        location = files.copy(spark, location, f"{new_scratch_path(spark)}/copy{name}")
    return add_line_numbers(
        with_split_position(
            with_split_metadata(spark.read.options(**READ_OPTIONS).text(location))
        )
    )
