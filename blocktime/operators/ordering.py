"""Distributed row numbering and running totals.

A window over a whole table, or one very large group, runs in a single task. To avoid this, rows
are range-partitioned by sort order. Each range is processed independently and then offset by the
totals of the preceding ranges.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    count,
    desc,
    desc_nulls_first,
    expr,
    first,
    monotonically_increasing_id,
    spark_partition_id,
)

from blocktime.functions.draws import SEED
from blocktime.session import materialize, get_shuffle_partitions

# Ranges are hash-partitioned across tasks, so each task needs many of them to balance the load.
RANGES_PER_PARTITION = 16
MIN_ROWS_PER_RANGE = 20_000
SAMPLES_PER_RANGE = 10


def add_row_numbers(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Sort the rows and add consecutive 1-based row numbers as the bigint column ``output_col``."""
    return add_row_numbers_by_group(rows, [], order_by, output_col, store=store)[0]


def add_row_numbers_by_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    *extra_aggs: Column,
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> tuple[DataFrame, list[Row]]:
    """Number rows like ``add_row_numbers``, within each of a small number of groups of any size.

    Spark resamples sort boundaries on every run, so the sorted rows are first passed to ``store``
    with their ``sort_range`` and an increasing ``sort_position`` that has gaps between ranges.
    Also returns one row per (range, group) segment, with its ``size`` and the ``extra_aggs``.
    """
    position_cols = {
        "sort_range": spark_partition_id(),
        "sort_position": monotonically_increasing_id(),
    }
    sorted_rows = store(rows.orderBy(*group_cols, *order_by).withColumns(position_cols))
    segment_aggs = (
        F.min("sort_position").alias("first_position"),
        count("*").alias("size"),
    )
    segments = (
        sorted_rows.groupBy("sort_range", *group_cols)
        .agg(*segment_aggs, *extra_aggs)
        .collect()
    )
    range_offsets = [0] * (
        1 + max((segment.sort_range for segment in segments), default=0)
    )
    rows_before, group_offsets = 0, {(): 0}
    for segment in sorted(segments, key=lambda segment: segment.first_position):
        range_offsets[segment.sort_range] = rows_before + 1 - segment.first_position
        group_offsets.setdefault(segment[1 : 1 + len(group_cols)], rows_before)
        rows_before += segment.size
    row_number = expr(
        f"sort_position + array({', '.join(map(str, range_offsets))})[sort_range]"
    )
    if group_cols:
        group_starts = expr(f"array({', '.join(map(str, group_offsets.values()))})")
        row_number = row_number - array_max(
            F.filter(group_starts, lambda start: start < row_number)
        )
    return sorted_rows.withColumn(output_col, row_number).drop(*position_cols), segments


def compute_range_bounds(rows: DataFrame, value_col: str) -> list[float]:
    """Compute bounds that split a numeric column into ranges with roughly equal row counts.

    The bounds come from a sample that scales with the number of shuffle partitions rather than the
    row count. They only affect how work is distributed: any bounds give the same results.
    """
    row_count = rows.count()
    max_ranges = RANGES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    num_ranges = min(row_count // MIN_ROWS_PER_RANGE, max_ranges)
    if num_ranges < 2:
        return []
    sample = (
        rows.select(value_col)
        .sample(num_ranges * SAMPLES_PER_RANGE / row_count, SEED)
        .dropna()
    )
    return sorted(row[0] for row in sample.collect())[::SAMPLES_PER_RANGE]


def with_range_id(
    rows: DataFrame, value_col: str, limits: Sequence[float]
) -> DataFrame:
    """Bucketize ``value_col`` at the given ``limits`` and add the bucket index as ``_range``."""
    splits = sorted({-math.inf, 0.0, math.inf, *limits})
    return Bucketizer(splits=splits, inputCol=value_col, outputCol="_range").transform(
        rows
    )


def with_running_totals(
    rows: DataFrame,
    value_col: str,
    limits: Sequence[float],
    sum_cols: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_<col>`` (by descending ``value_col``) and ``total_<col>`` for ``sum_cols``.

    ``value_col`` must hold numbers that are unique within a group. Each range of a group gets an
    offset row with the sums of the higher ranges. No window partition is therefore larger than one
    range or the number of ranges, and no join or broadcast is needed.
    """
    bucketed = with_range_id(rows, value_col, limits)
    group_window = Window.partitionBy(*group_cols).orderBy(desc("_range"))
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offset_rows = (
        bucketed.groupBy("_range", *group_cols)
        .agg(*[F.sum(name).alias(name) for name in sum_cols])
        .select(
            "_range",
            *group_cols,
            *[F.sum(name).over(preceding_window).alias(name) for name in sum_cols],
            *[
                F.sum(name).over(full_window).alias(f"total_{name}")
                for name in sum_cols
            ],
        )
    )

    running_window = (
        Window.partitionBy("_range", *group_cols)
        .orderBy(desc_nulls_first(value_col))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sums = {f"running_{name}": F.sum(name).over(running_window) for name in sum_cols}
    sums |= {
        f"total_{name}": first(f"total_{name}").over(running_window)
        for name in sum_cols
    }
    return (
        bucketed.unionByName(offset_rows, allowMissingColumns=True)
        .withColumns(sums)
        .filter(col(value_col).isNotNull())
        .drop("_range")
    )
