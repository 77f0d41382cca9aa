"""Isotonic regression of the delay rate on a model's score.

Uses the pool adjacent violators algorithm (PAVA). Merge order does not affect the result, so PAVA
runs on each score range independently and then on the resulting pools. Each pool's rate is a
distinct fraction, so n rows produce at most about n^(2/3) pools, and usually far fewer.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, lit, size, sort_array, struct

from blocktime.operators.delay_rates import count_delays
from blocktime.operators.joins import LookupTable, total_bytes
from blocktime.operators.ordering import compute_range_bounds, with_range_id

POOL_SCHEMA = (
    "model_name string, score double, total_flights bigint, delayed_flights bigint"
)


def _pool_adjacent_violators(counts: pa.Table) -> pa.Table:
    counts = counts.sort_by("score")
    rows = zip(
        counts["total_flights"].to_pylist(), counts["delayed_flights"].to_pylist()
    )
    pools = []
    for start_index, (total, delayed) in enumerate(rows):
        while pools and pools[-1][2] * total >= delayed * pools[-1][1]:
            start_index, prev_total, prev_delayed = pools.pop()
            total = total + prev_total
            delayed = delayed + prev_delayed
        pools.append((start_index, total, delayed))
    start_indices, totals, delayed_counts = map(pa.array, zip(*pools))
    min_scores = counts.select(["model_name", "score"]).take(start_indices)
    return min_scores.append_column("total_flights", totals).append_column(
        "delayed_flights", delayed_counts
    )


def fit_calibration_maps(scored: DataFrame) -> DataFrame:
    """Fit a step function per model, with each step's ``lowest_score`` and ``calibrated_score``."""
    counts = count_delays(scored.groupBy("model_name", "score"))
    return (
        with_range_id(counts, "score", compute_range_bounds(scored, "score"))
        .groupBy("model_name", "_range")
        .applyInArrow(_pool_adjacent_violators, POOL_SCHEMA)
        .groupBy("model_name")
        .applyInArrow(_pool_adjacent_violators, POOL_SCHEMA)
        .selectExpr(
            "model_name",
            "score AS lowest_score",
            "delayed_flights / total_flights AS calibrated_score",
        )
    )


def apply_calibration_maps(scored: DataFrame, calibration_maps: DataFrame) -> DataFrame:
    """Add ``calibrated_score`` from fitted maps. Scores below a model's first step use that step.

    Each row runs a binary search over its model's steps, in generated code and without a shuffle.
    """
    steps = sort_array(collect_list(struct("lowest_score", "calibrated_score")))
    model_steps = calibration_maps.groupBy("model_name").agg(steps.alias("_steps"))
    size_bytes, max_steps = model_steps.agg(
        total_bytes(model_steps), F.max(size("_steps"))
    ).first()
    df = (
        LookupTable(model_steps, ["model_name"], size_bytes)
        .attach(scored)
        .withColumn("_at", lit(0))
    )
    for bit in reversed(range((max_steps or 0).bit_length())):
        next_index = f"_at + {2**bit}"
        meets_lower_bound = f"get(_steps, {next_index}).lowest_score <= score"
        df = df.withColumn("_at", expr(f"IF({meets_lower_bound}, {next_index}, _at)"))
    calibrated_expr = "nvl2(nanvl(score, NULL), _steps[_at].calibrated_score, NULL) AS calibrated_score"
    return df.selectExpr(*scored.columns, calibrated_expr)
