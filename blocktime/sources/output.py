"""Write a job's output tables and report its metrics."""

import logging
import time
from collections.abc import Sequence
from functools import partial
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from blocktime.session import run_concurrently, new_scratch_path
from blocktime.sources import files
from blocktime.sources.tables import KeyedTable, Table

log = logging.getLogger("blocktime")

PREVIEW_ROWS, PREVIEW_WIDTH = 30, 40


class Output:
    """A job's output directory. Defaults to a new path in the shared scratch directory."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/") if folder else new_scratch_path(spark)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str, schema: StructType | str | None = None) -> Table:
        return Table(self.spark, self.path(name), schema)

    def keyed_table(
        self, name: str, keys: Sequence[str], schema: StructType | str | None = None
    ) -> KeyedTable:
        return KeyedTable(self.spark, self.path(name), keys, schema)

    def read(self, name: str) -> DataFrame:
        """Read the latest snapshot of a non-keyed table."""
        return self.table(name).read()

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table and return a DataFrame that reads the written data."""
        written_df = self.table(name).replace(df, partition_by)
        log.info("wrote %s", self.path(name))
        return written_df

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write independent tables concurrently."""
        writes = [partial(self.write, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, writes)))

    def holds(self, df: DataFrame) -> bool:
        """Return whether ``df`` is backed only by files in this output directory."""
        input_files = df.inputFiles()
        return bool(input_files) and files.all_files_under(
            self.spark, input_files, self.folder
        )

    def report(self, **metrics: Any) -> None:
        """Log named metrics and save them as JSON under ``figures/``."""
        for name, value in metrics.items():
            log.info("%s: %s", name, value)
        files.write_json(
            self.spark, self.path(f"figures/{time.time_ns()}.json"), metrics
        )

    def figures(self) -> dict[str, Any]:
        """Return the latest value of each metric reported to this directory."""
        latest: dict[str, Any] = {}
        for path in sorted(files.glob_paths(self.spark, self.path("figures/*.json"))):
            latest |= files.read_json(self.spark, path)
        return latest


def log_preview(title: str, df: DataFrame, limit: int = PREVIEW_ROWS) -> None:
    """Log the first rows of a stored table if INFO logging is enabled."""
    if log.isEnabledFor(logging.INFO):
        first_rows = pd.DataFrame(df.take(limit), columns=df.columns, dtype=object)
        log.info(
            "%s:\n%s",
            title,
            first_rows.to_string(index=False, max_colwidth=PREVIEW_WIDTH),
        )
