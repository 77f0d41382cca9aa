"""Benchmark typical tasks on increasing sample sizes to measure how a cluster scales."""

import logging
import time
from collections.abc import Callable, Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from blocktime.operators import features, sampling, traffic
from blocktime.operators.categories import NAMES
from blocktime.operators.cleaning import OPERATED
from blocktime.sources.datasets import read_flights
from blocktime.sources.literals import create_literal_df
from blocktime.sources.output import Output

log = logging.getLogger("blocktime")

# A task takes operated flights, fully evaluates its result and returns the result size.
Task = Callable[[DataFrame], int]

SAMPLE_PERCENTS = (10, 50, 100)
TASK_COLUMNS = ("fl_date", *NAMES, "distance")
TIMINGS_SCHEMA = "task string, data_percent int, sample_rows bigint, result_size bigint, seconds double"


def _force_evaluation(df: DataFrame) -> int:
    """Fully evaluate ``df`` and return its row count. ``count`` alone would allow column pruning."""
    observation = Observation()
    df.observe(observation, count("*").alias("rows")).write.format("noop").mode(
        "append"
    ).save()
    return observation.get["rows"]


TASKS: Mapping[str, Task] = {
    "departures_by_origin": lambda flights: _force_evaluation(
        traffic.departures_by_origin(flights)
    ),
    "distance_by_airline": lambda flights: _force_evaluation(
        traffic.distance_by_airline(flights)
    ),
    "same_day_origin_pairs": lambda flights: traffic.count_total_pairs(
        traffic.count_same_day_pairs(flights)
    ),
    "encode_operated_flights": lambda flights: _force_evaluation(
        features.encode_categories(flights)[0]
    ),
}


def time_task(task: Task, raw_flights: DataFrame) -> tuple[int, float]:
    """Run ``task`` on the operated flights and return its result size and elapsed seconds."""
    start_time = time.perf_counter()
    return (
        task(OPERATED.clean(raw_flights, TASK_COLUMNS)),
        time.perf_counter() - start_time,
    )


def time_tasks(
    raw_flights: DataFrame,
    tasks: Mapping[str, Task] = TASKS,
    percents: Sequence[int] = SAMPLE_PERCENTS,
) -> DataFrame:
    """Time each task on each sample. Samples are first written to Parquet to match the full dataset.

    A task that fails in Spark is logged and recorded with null size and time; the others still run.
    """
    scratch = Output(raw_flights.sparkSession)
    timings = []
    for percent in percents:
        input_df = raw_flights
        if percent < 100:
            sampled_df = sampling.sample(raw_flights, percent / 100)
            input_df = scratch.write(
                "sample", sampled_df.select("cancelled", "diverted", *TASK_COLUMNS)
            )
        row_count = input_df.count()
        for name, task in tasks.items():
            try:
                metrics = time_task(task, input_df)
            except (PySparkException, Py4JJavaError):
                log.exception("Task %s failed on %d%% of the flights.", name, percent)
                metrics = (None, None)
            timings.append((name, percent, row_count, *metrics))
    return create_literal_df(raw_flights.sparkSession, timings, TIMINGS_SCHEMA)


def benchmark_suite(spark: SparkSession, source: str) -> DataFrame:
    """Time two aggregations, the pair count and category encoding on 10, 50 and 100% of the flights."""
    return time_tasks(read_flights(spark, source))
