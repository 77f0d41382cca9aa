"""Helpers for building test tables and verifying results independently of the library's logic."""

import math
import os
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from dataclasses import dataclass
from datetime import date
from io import StringIO
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from blocktime import schema
from blocktime.catalog import get_reference_sql
from blocktime.sources.tables import Table

INPUT_TABLES = (
    "flights",
    "flight_csv_lines",
    "flight_updates",
    "upcoming_flights",
    "model_predictions",
)

# A synthetic flight that passes every validation rule.
VALID_RECORD = {
    "fl_date": date(2023, 1, 1),
    "airline": "Alder Air",
    "fl_number": 7,
    "origin": "AAA",
    "dest": "BBB",
    "crs_dep_time": 1200,
    "dep_time": 1203.0,
    "dep_delay": 3.0,
    "crs_arr_time": 1600,
    "arr_delay": 5.0,
    "cancelled": 0.0,
    "diverted": 0.0,
    "crs_elapsed_time": 300.0,
    "distance": 2500.0,
}


def _as_arrow(table_name: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema.TABLES[table_name]))


def make_flight_rows(overrides: Sequence[dict]) -> list[dict]:
    """Build one flight per dict of overrides to ``VALID_RECORD``, with ids starting at 0."""
    return [
        {"flight_id": i, **VALID_RECORD, **override}
        for i, override in enumerate(overrides)
    ]


def make_flights_df(spark: SparkSession, overrides: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(_as_arrow("flights", make_flight_rows(overrides)))


def write_table(source: Path, table_name: str, rows: Sequence[dict]) -> Path:
    """Append the rows to an input table as a new Parquet file and return its path."""
    table_dir = source / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"{uuid.uuid4().hex}.parquet"
    pq.write_table(_as_arrow(table_name, rows), path)
    return path


def backdate_file(path: Path, days: int = 365) -> None:
    """Backdate a file to simulate a backfill that preserves modification times."""
    timestamp = time.time() - days * 86_400
    os.utime(path, (timestamp, timestamp))


def _connect(source: str | Path, sql: str):
    connection = duckdb.connect()
    for path in Path(source).glob("*.parquet"):
        if path.stem in sql:
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE TABLE {path.stem} AS FROM read_parquet('{pattern}')"
            )
    return connection


def run_reference_sql(job: str, source: str | Path) -> pd.DataFrame:
    """Run the job's reference SQL in DuckDB and return the result."""
    relation = _connect(source, get_reference_sql(job)).sql(get_reference_sql(job))
    return pd.DataFrame(relation.fetchall(), columns=relation.columns)


def _comparison_expr(name: str, spark_type: str) -> str:
    """Return the SQL expression to compare a column by, rounding doubles to ten significant digits."""
    if spark_type == "array<double>":
        return (
            f"list_transform({name}, lambda item: {_comparison_expr('item', 'double')})"
        )
    if spark_type == "double":
        return f"""if(isnan("{name}"), 'NaN', printf('%.9e', "{name}"::DOUBLE + 0))"""
    return f'"{name}"'


def assert_matches_sql(result_df: DataFrame, job: str, source: str | Path) -> None:
    """Assert that the columns and rows match the job's reference SQL, including duplicates."""
    assert_equals_sql(result_df, get_reference_sql(job), source)


def assert_equals_sql(result_df: DataFrame, sql: str, source: str | Path) -> None:
    connection = _connect(source, sql)
    connection.register("result", result_df.toArrow())
    connection.execute(f"CREATE TABLE wanted AS {sql}")
    assert result_df.columns == connection.table("wanted").columns
    columns = ", ".join(_comparison_expr(*column) for column in result_df.dtypes)
    for left, right in [("result", "wanted"), ("wanted", "result")]:
        diff_sql = (
            f"SELECT {columns} FROM {left} EXCEPT ALL SELECT {columns} FROM {right}"
        )
        extra_rows = connection.sql(diff_sql).fetchall()
        assert (
            not extra_rows
        ), f"{len(extra_rows)} rows only in {left}, such as {extra_rows[:3]}"


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC by comparing every pair of a delayed and an on-time row."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    on_time = scores[labels == 0]
    delayed = scores[labels == 1]
    win_rates = [
        np.mean(score > on_time) + np.mean(score == on_time) / 2 for score in delayed
    ]
    return float(np.mean(win_rates))


def has_known_categories(
    pdf: pd.DataFrame, reference_pdf: pd.DataFrame, columns: Sequence[str]
) -> np.ndarray:
    return np.all(
        [pdf[column].isin(reference_pdf[column]) for column in columns], axis=0
    )


def is_plausible(count: float, mean: float) -> bool:
    """Return whether a random count is within five standard deviations of its expected value."""
    return abs(count - mean) <= 5 * math.sqrt(mean) + 5


def run_selected_jobs(
    request: pytest.FixtureRequest, run_job: Callable
) -> dict[str, Future]:
    """Call ``run_job`` for the ``job`` of each selected test that uses the requesting fixture.

    Jobs run concurrently because query planning dominates their runtime on small data.
    """
    selected_jobs = dict.fromkeys(
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    )
    with ThreadPoolExecutor(4) as pool:
        return {job: pool.submit(run_job, job) for job in selected_jobs}


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@dataclass
class TaskMetrics:
    """Task metrics summed over a set of Spark jobs."""

    rows_read: int = 0
    rows_shuffled: int = 0


@contextmanager
def measured_work(spark: SparkSession) -> Iterator[TaskMetrics]:
    """Yield task metrics for the Spark jobs started in the block, populated on exit."""
    context = spark.sparkContext._jsc.sc()
    tag = uuid.uuid4().hex
    metrics = TaskMetrics()
    context.addJobTag(tag)
    try:
        yield metrics
    finally:
        context.removeJobTag(tag)
    context.listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    jobs = [tracker.getJobInfo(job_id).get() for job_id in tracker.getJobIdsForTag(tag)]
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds()}:
        # Spark evicts skipped stages from the status store first.
        if tracker.getStageInfo(stage_id).isDefined():
            stage = context.statusStore().lastStageAttempt(stage_id)
            metrics.rows_read += stage.inputRecords()
            metrics.rows_shuffled += stage.shuffleWriteRecords()


@contextmanager
def stops_at_write_to(table_name: str, after: bool = False) -> Iterator[None]:
    """Inject a failure just before or after a commit to the table and expect the job to raise it."""
    original_commit = Table._commit

    def commit_or_fail(table: Table, *args):
        if not table.path.endswith(f"/{table_name}"):
            return original_commit(table, *args)
        if after:
            original_commit(table, *args)
        raise RuntimeError("stopped by the test")

    with mock.patch.object(Table, "_commit", commit_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
