"""Binary classification metrics and threshold tuning for delay predictions.

Inputs have an ``is_delayed`` label and a ``prediction`` or ``score`` column. Each row counts as
one flight unless weighted by the SQL expression ``flights_per_row``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, expr, lit

from blocktime.functions.counts import count_where
from blocktime.functions.flight import is_number
from blocktime.operators.curves import BY_MODEL, ScoreCurve

# Thresholds are integer percentages, since steps of 0.05 would accumulate floating-point error.
THRESHOLD_PERCENTS = range(10, 100, 5)
DEFAULT_THRESHOLD_PERCENT = 50
FINAL_THRESHOLD_PERCENT = 55

# Maps each confusion matrix cell to its (label, prediction) pair.
CONFUSION_CELLS = {
    "true_positives": (1, 1),
    "false_positives": (0, 1),
    "false_negatives": (1, 0),
    "true_negatives": (0, 0),
}


def _meets_threshold_sql(percent: int) -> str:
    return f"score >= {percent} / 100"


def _highest_threshold_met(percents: Sequence[int], default: int) -> Column:
    cases = [
        f"WHEN {_meets_threshold_sql(percent)} THEN {percent}"
        for percent in sorted(percents)[::-1]
    ]
    return expr(f"CASE {' '.join(cases)} ELSE {default} END")


def predict_at_threshold(percent: int) -> Column:
    """Return 1 if ``score`` meets the threshold, 0 if it does not, and null if it is null."""
    return expr(f"int({_meets_threshold_sql(percent)})")


def accuracy(
    predictions: DataFrame, by: Sequence[str] = BY_MODEL, flights_per_row: str = "1"
) -> DataFrame:
    """Compute accuracy over scored rows and over all rows, plus the majority-class baseline."""
    counts = predictions.groupBy(*by).agg(
        count_where("true", flights_per_row).alias("test_rows"),
        count_where("prediction IS NOT NULL", flights_per_row).alias("scored_rows"),
        count_where("prediction = is_delayed", flights_per_row).alias("correct_rows"),
        count_where("is_delayed = 1", flights_per_row).alias("delayed_rows"),
    )
    return counts.selectExpr(
        "* EXCEPT (delayed_rows)",
        "try_divide(correct_rows, scored_rows) AS accuracy_scored",
        "try_divide(correct_rows, test_rows) AS accuracy_total",
        "try_divide(greatest(delayed_rows, test_rows - delayed_rows), test_rows) AS majority_share",
    )


def auc_and_accuracy(
    predictions: DataFrame,
    by: Sequence[str] = BY_MODEL,
    flights_per_row: str = "1",
    limits: Sequence[float] | None = None,
) -> DataFrame:
    """Compute exact AUC and accuracy on scored rows. ``limits`` is passed to ``ScoreCurve.exact``."""
    correct_count = count_where("prediction = is_delayed", flights_per_row).alias(
        "correct"
    )
    curve = ScoreCurve.exact(
        predictions, by, "score", flights_per_row, [correct_count], limits
    )
    return curve.area(F.sum("correct").alias("correct_rows")).selectExpr(
        *by,
        "delayed_rows + on_time_rows AS scored_rows",
        "delayed_rows",
        "correct_rows / (delayed_rows + on_time_rows) AS accuracy",
        "auc",
    )


def _confusion_counts(flights_per_row: str) -> list[Column]:
    return [
        count_where(
            f"is_delayed = {label} AND prediction = {prediction}", flights_per_row
        ).alias(name)
        for name, (label, prediction) in CONFUSION_CELLS.items()
    ]


def count_outcomes(predictions: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Count confusion matrix outcomes and rows without a 0/1 prediction. Supports streaming input."""
    skipped_count = count_where("(prediction IN (0, 1)) IS NOT TRUE").alias(
        "skipped_rows"
    )
    return predictions.groupBy(*by).agg(*_confusion_counts("1"), skipped_count)


def with_accuracy(outcomes: DataFrame) -> DataFrame:
    """Add an ``accuracy`` column computed from the four confusion matrix counts."""
    accuracy_expr = (
        f"try_divide(true_positives + true_negatives, {' + '.join(CONFUSION_CELLS)})"
    )
    return outcomes.withColumn("accuracy", expr(accuracy_expr))


def confusion_matrix(
    predictions: DataFrame, by: Sequence[str] = BY_MODEL, flights_per_row: str = "1"
) -> DataFrame:
    """Return the confusion matrix in long format: four rows per group, with 0 for empty cells."""
    cells = ", ".join(
        f"{label}, {prediction}, {name}"
        for name, (label, prediction) in CONFUSION_CELLS.items()
    )
    return (
        predictions.filter("prediction IN (0, 1)")
        .groupBy(*by)
        .agg(*_confusion_counts(flights_per_row))
        .selectExpr(
            *by,
            f"stack({len(CONFUSION_CELLS)}, {cells}) AS (is_delayed, predicted, cell_rows)",
        )
    )


def threshold_sweep(
    scored: DataFrame,
    by: Sequence[str] = BY_MODEL,
    flights_per_row: str = "1",
    percents: Sequence[int] = THRESHOLD_PERCENTS,
) -> DataFrame:
    """Compute confusion matrix counts and accuracy at each threshold.

    Rows are pre-aggregated by the highest threshold they meet, so only the aggregated counts are
    exploded across thresholds.
    """
    return with_accuracy(
        scored.filter(is_number(col("score")))
        .groupBy(
            *by, "is_delayed", _highest_threshold_met(percents, -1).alias("reached")
        )
        .agg(expr(f"sum({flights_per_row}) AS flights"))
        .withColumn("threshold_pct", explode(lit(list(percents))))
        .withColumn("prediction", expr("int(reached >= threshold_pct)"))
        .groupBy(*by, "threshold_pct")
        .agg(*_confusion_counts("flights"))
    )


def select_best_threshold(sweep: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Select the most accurate threshold (lowest on ties), or the default if no prediction is correct."""
    correct_count = "true_positives + true_negatives"
    best_threshold = f"max_by(threshold_pct, struct({correct_count}, -threshold_pct))"
    return sweep.groupBy(*by).agg(
        expr(f"max({' + '.join(CONFUSION_CELLS)}) AS scored_rows"),
        expr(
            f"IF(max({correct_count}) > 0, {best_threshold}, {DEFAULT_THRESHOLD_PERCENT}) AS best_threshold_pct"
        ),
        expr("max(accuracy) AS best_accuracy"),
        expr(
            f"max(IF(threshold_pct = {DEFAULT_THRESHOLD_PERCENT}, accuracy, NULL)) AS default_accuracy"
        ),
    )


def calibration_curve(
    scored: DataFrame, by: Sequence[str] = BY_MODEL, bin_width: int = 10
) -> DataFrame:
    """Compare mean ``score`` with the observed delay rate in score bins of ``bin_width`` percent."""
    return (
        scored.filter(is_number(col("score")))
        .groupBy(
            *by,
            _highest_threshold_met(range(bin_width, 100, bin_width), 0).alias(
                "band_start_pct"
            ),
        )
        .agg(
            count("*").alias("scored_rows"),
            avg("score").alias("mean_score"),
            avg("is_delayed").alias("delay_rate"),
        )
    )
