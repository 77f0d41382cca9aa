"""ROC curves, precision-recall curves and AUC for flight delay scores.

Rows are first aggregated by distinct score, so a constant-score model reduces to one row. Running
totals are then computed per score range, so a model without ties is not limited to a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    max_by,
    percentile_approx,
    posexplode,
    sequence,
    split,
    struct,
    try_divide,
)

from blocktime.functions.flight import is_number
from blocktime.operators.ordering import compute_range_bounds, with_running_totals
from blocktime.session import materialize

BY_MODEL = ("model_name",)

# Quantiles per class, each with a relative rank error of at most 1/SKETCH_ACCURACY. This bounds the
# error on each axis of the curve by 1/4000 + 1/2500, and the AUC error by twice that: 0.0013.
SKETCH_QUANTILES = 2000
SKETCH_ACCURACY = 2500


def _exact_product(left: str, right: str) -> Column:
    """Multiply as decimals, since pair counts overflow 64 bits long before row counts do."""
    return expr(f"CAST({left} AS DECIMAL(18)) * CAST({right} AS DECIMAL(18))")


@dataclass(frozen=True)
class ScoreCurve:
    """A curve with one step per distinct score, in descending order, for each group in ``by``.

    Each step holds its ``threshold`` and ``point_no``, the ``delayed`` and ``on_time`` counts at
    that score, the ``true_positives`` and ``false_positives`` at or above that score, and the
    group totals ``delayed_rows`` and ``on_time_rows``.
    """

    steps: DataFrame
    by: Sequence[str]

    @classmethod
    def exact(
        cls,
        scored: DataFrame,
        by: Sequence[str] = BY_MODEL,
        score: str = "score",
        flights_per_row: str = "1",
        extra_aggs: Sequence[Column] = (),
        limits: Sequence[float] | None = None,
    ) -> Self:
        """Build the exact curve from rows that have a score. ``extra_aggs`` adds per-step sums.

        ``scored`` is sampled first, so it should be materialized. If it is expensive to compute,
        get ``limits`` from ``compute_range_bounds`` on a materialized table with similar scores.
        """
        if limits is None:
            limits = compute_range_bounds(scored, score)
        counts = (
            scored.filter(is_number(col(score)))
            .groupBy(*by, col(score).alias("threshold"))
            .agg(
                expr(f"sum({flights_per_row} * is_delayed) AS delayed"),
                expr(f"sum({flights_per_row} * (1 - is_delayed)) AS on_time"),
                expr("1L AS points"),
                *extra_aggs,
            )
        )
        sum_cols = [name for name in counts.columns if name not in (*by, "threshold")]
        steps = with_running_totals(
            counts, "threshold", limits, sum_cols, by
        ).selectExpr(
            *counts.columns,
            "running_points AS point_no",
            "running_delayed AS true_positives",
            "running_on_time AS false_positives",
            "total_delayed AS delayed_rows",
            "total_on_time AS on_time_rows",
        )
        return cls(steps, by)

    def materialized(self) -> Self:
        """Return a copy of the curve with its steps materialized for reuse."""
        return replace(self, steps=materialize(self.steps))

    def area(self, *extra_aggs: Column) -> DataFrame:
        """Compute ``auc``, the fraction of (delayed, on-time) pairs ranked correctly.

        Ties count as half.
        """
        return _compute_auc(self.steps, self.by, *extra_aggs)

    def roc_points(self) -> DataFrame:
        """Return all ROC curve points, starting at point 0 with no positive predictions."""
        return self._from_origin().selectExpr(
            *self.by,
            "point_no",
            "threshold",
            "true_positives",
            "false_positives",
            "try_divide(true_positives, delayed_rows) AS tpr",
            "try_divide(false_positives, on_time_rows) AS fpr",
        )

    def precision_recall_points(self) -> DataFrame:
        """Return all precision-recall curve points, starting at point 0 (precision 1, recall 0)."""
        return self._from_origin().selectExpr(
            *self.by,
            "point_no",
            "threshold",
            "true_positives + false_positives AS flagged_rows",
            "IF(point_no = 0, 1, true_positives / (true_positives + false_positives)) AS precision",
            "IF(point_no = 0, 0, try_divide(true_positives, delayed_rows)) AS recall",
        )

    def best_balanced_threshold(self) -> DataFrame:
        """Find the lowest threshold that maximizes balanced accuracy, per group with both classes.

        A step without delayed rows only adds false positives, so it cannot be optimal.
        """
        # Monotonic in balanced accuracy, but an integer, so ties compare exactly.
        objective = _exact_product("true_positives", "on_time_rows") - _exact_product(
            "false_positives", "delayed_rows"
        )
        metrics = struct(
            "threshold",
            expr("true_positives / delayed_rows AS recall"),
            expr("(on_time_rows - false_positives) / on_time_rows AS specificity"),
        )
        return (
            self.steps.filter("delayed > 0 AND on_time_rows > 0")
            .groupBy(*self.by)
            .agg(max_by(metrics, struct(objective, "point_no")).alias("best"))
            .selectExpr(
                *self.by,
                "best.*",
                "(best.recall + best.specificity) / 2 AS balanced_accuracy",
            )
        )

    def _from_origin(self) -> DataFrame:
        """Return the steps with the origin (point 0) prepended to each group."""
        point = "struct(point_no, threshold, true_positives, false_positives)"
        origin = (
            "struct(0L AS point_no, double(NULL) AS threshold, "
            "0L AS true_positives, 0L AS false_positives)"
        )
        return self.steps.selectExpr(
            *self.by,
            "delayed_rows",
            "on_time_rows",
            f"inline(IF(point_no = 1, array({origin}, {point}), array({point})))",
        )


def _compute_auc(steps: DataFrame, by: Sequence[str], *extra_aggs: Column) -> DataFrame:
    twice_concordant = F.sum(_exact_product("on_time", "2 * true_positives - delayed"))
    twice_total = _exact_product("sum(on_time)", "2 * sum(delayed)")
    return steps.groupBy(*by).agg(
        F.sum("delayed").alias("delayed_rows"),
        F.sum("on_time").alias("on_time_rows"),
        try_divide(twice_concordant.cast("double"), twice_total.cast("double")).alias(
            "auc"
        ),
        *extra_aggs,
    )


def _approx_curve_steps(scored: DataFrame, by: Sequence[str], score: str) -> DataFrame:
    """Approximate the curve steps by using each class's score quantiles in place of its rows.

    Only sketches are shuffled. They are rank-based, so the error is independent of the score scale.
    """
    midpoints = ",".join(
        str((n + 0.5) / SKETCH_QUANTILES) for n in range(SKETCH_QUANTILES)
    )
    probabilities = split(lit(midpoints), ",").cast("array<double>")
    counts = (
        scored.filter(is_number(col(score)))
        .groupBy(*by, "is_delayed")
        .agg(
            count("*").alias("class_rows"),
            percentile_approx(score, probabilities, SKETCH_ACCURACY).alias("quantiles"),
        )
        .select(
            *by,
            "is_delayed",
            "class_rows",
            posexplode("quantiles").alias("n", "threshold"),
        )
        .repartition(*by)
        .groupBy(*by, "threshold")
        .agg(
            expr("sum(is_delayed) AS delayed"),
            expr("sum(1 - is_delayed) AS on_time"),
            expr("sum(IF(n = 0, class_rows, 0)) AS scored_rows"),
        )
    )
    running_window = Window.partitionBy(*by).orderBy(desc("threshold"))
    return counts.withColumns(
        {
            "true_positives": F.sum("delayed").over(running_window),
            "false_positives": F.sum("on_time").over(running_window),
        }
    )


def approx_area(
    scored: DataFrame, by: Sequence[str] = BY_MODEL, score: str = "score"
) -> DataFrame:
    """Return each group's exact ``scored_rows`` count and its ROC AUC to within 0.002."""
    auc_by_group = _compute_auc(
        _approx_curve_steps(scored, by, score),
        by,
        F.sum("scored_rows").alias("scored_rows"),
    )
    return auc_by_group.select(*by, "scored_rows", col("auc").alias("approx_auc"))


def approx_roc(
    scored: DataFrame, by: Sequence[str] = BY_MODEL, score: str = "score"
) -> DataFrame:
    """Approximate the TPR at 1% increments of the FPR, for each group with both classes."""
    quantiles_per_pct = SKETCH_QUANTILES // 100
    step_start = col("false_positives") - col("on_time")
    step_end = col("false_positives")
    fpr_grid = sequence(
        floor(step_start / quantiles_per_pct), floor(step_end / quantiles_per_pct)
    )
    target_fp = col("fpr_pct") * quantiles_per_pct
    remaining_fraction = coalesce(try_divide(step_end - target_fp, "on_time"), lit(0))
    interpolated_tp = col("true_positives") - col("delayed") * remaining_fraction
    points = (
        _approx_curve_steps(scored, by, score)
        .withColumn("fpr_pct", explode(fpr_grid.cast("array<int>")))
        .filter(target_fp >= step_start)
        .groupBy(*by, "fpr_pct")
        .agg((F.max(interpolated_tp) / SKETCH_QUANTILES).alias("tpr"))
    )
    has_both_classes = bool_or(expr("fpr_pct = 100 AND tpr = 1")).over(
        Window.partitionBy(*by)
    )
    return (
        points.withColumn("has_both", has_both_classes)
        .filter("has_both")
        .drop("has_both")
    )
