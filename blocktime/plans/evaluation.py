"""Classifier evaluation jobs based on the prediction log for held-out flights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last, expr, get

from blocktime.functions import flight
from blocktime.operators import comparison, curves, recalibration, verdicts
from blocktime.operators.curves import ScoreCurve
from blocktime.operators.joins import salted_join
from blocktime.operators.ordering import add_row_numbers, compute_range_bounds
from blocktime.session import materialize
from blocktime.sources.datasets import read_flights, read_predictions
from blocktime.sources.output import Output, log_preview


def _read_labelled_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Read predictions, adding the ``is_delayed`` label and the delay probability as ``score``."""
    return read_predictions(spark, source).withColumns(
        {"is_delayed": flight.is_delayed(), "score": get("probability", 1)}
    )


def auc_by_model(spark: SparkSession, source: str) -> DataFrame:
    """Rank the models by exact ROC AUC, computed from their margins."""
    aucs = ScoreCurve.exact(
        _read_labelled_predictions(spark, source), score="margin"
    ).area()
    ranked = add_row_numbers(aucs, [desc_nulls_last("auc"), "model_name"], "auc_rank")
    return ranked.withColumn("auc_rank", col("auc_rank").cast("int"))


def paired_model_comparison(spark: SparkSession, source: str) -> DataFrame:
    """Compare the AUCs of each pair of models on the flights both scored, with a standard error.

    A difference of less than about two standard errors is not statistically significant.
    """
    return comparison.compare_auc(
        comparison.find_shared_flights(_read_labelled_predictions(spark, source))
    )


def approx_auc(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each model's ROC AUC to within 0.002, without sorting the predictions."""
    return curves.approx_area(_read_labelled_predictions(spark, source), score="margin")


def roc_points(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return every point of each model's ROC curve, and write the AUCs to ``roc_areas``."""
    curve = ScoreCurve.exact(_read_labelled_predictions(spark, source)).materialized()
    log_preview("ROC areas", Output(spark, output).write("roc_areas", curve.area()))
    return curve.roc_points()


def approx_roc_curve(spark: SparkSession, source: str) -> DataFrame:
    """Approximate each model's ROC curve with 101 points for plotting."""
    return curves.approx_roc(_read_labelled_predictions(spark, source))


def precision_recall_points(spark: SparkSession, source: str) -> DataFrame:
    """Return every point of each model's precision-recall curve."""
    return ScoreCurve.exact(
        _read_labelled_predictions(spark, source)
    ).precision_recall_points()


def accuracy_by_model(spark: SparkSession, source: str) -> DataFrame:
    """Compute each model's accuracy over scored and all rows, with the majority-class baseline."""
    return verdicts.accuracy(_read_labelled_predictions(spark, source))


def confusion_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Compute each model's binary confusion matrix."""
    return verdicts.confusion_matrix(_read_labelled_predictions(spark, source))


def threshold_sweep(spark: SparkSession, source: str) -> DataFrame:
    """Compute each model's accuracy and error counts at the thresholds 0.10, 0.15, ..., 0.95."""
    return verdicts.threshold_sweep(_read_labelled_predictions(spark, source))


def best_threshold(spark: SparkSession, source: str) -> DataFrame:
    """Select each model's most accurate threshold from the sweep and compare it with 0.5."""
    return verdicts.select_best_threshold(threshold_sweep(spark, source))


def best_balanced_threshold(spark: SparkSession, source: str) -> DataFrame:
    """Find each model's best threshold by balanced accuracy (mean of recall and specificity).

    Unlike plain accuracy, this metric does not favour predicting every flight as on time.
    """
    return ScoreCurve.exact(
        _read_labelled_predictions(spark, source)
    ).best_balanced_threshold()


def calibration_by_model(spark: SparkSession, source: str) -> DataFrame:
    """Compare each model's mean score with the observed delay rate in ten score bins.

    Training on balanced classes inflates scores; this shows whether they are still calibrated.
    """
    return verdicts.calibration_curve(_read_labelled_predictions(spark, source))


def recalibrate_scores(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Calibrate each model's scores to observed delay rates with isotonic regression.

    Writes ``calibration_maps`` for use on new scores, and ``squared_errors`` before and after.
    """
    out = Output(spark, output)
    predictions = _read_labelled_predictions(spark, source).filter(
        flight.is_number(col("score"))
    )
    scored = predictions.select("prediction_id", "model_name", "score", "is_delayed")
    calibration_maps = out.write(
        "calibration_maps", recalibration.fit_calibration_maps(scored)
    )
    calibrated = recalibration.apply_calibration_maps(scored, calibration_maps)
    errors = calibrated.groupBy("model_name").agg(
        expr("avg(pow(score - is_delayed, 2)) AS error_before"),
        expr("avg(pow(calibrated_score - is_delayed, 2)) AS error_after"),
    )
    log_preview("mean squared errors", out.write("squared_errors", errors))
    return calibrated


def apply_threshold(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Apply the final threshold of 0.55 to the logged scores and flag changed predictions.

    Writes each model's ``accuracy`` and ``confusion_matrix`` at that threshold.
    """
    relabelled = (
        _read_labelled_predictions(spark, source)
        .filter(flight.is_number(col("score")))
        .withColumnRenamed("prediction", "logged_prediction")
        .withColumn(
            "prediction",
            verdicts.predict_at_threshold(verdicts.FINAL_THRESHOLD_PERCENT),
        )
    )
    confusion_counts = materialize(
        relabelled.groupBy("model_name", "is_delayed", "prediction").count()
    )
    Output(spark, output).write_all(
        accuracy=verdicts.accuracy(confusion_counts, flights_per_row="count"),
        confusion_matrix=verdicts.confusion_matrix(
            confusion_counts, flights_per_row="count"
        ),
    )
    return relabelled.selectExpr(
        "prediction_id",
        "model_name",
        "flight_id",
        "score",
        "is_delayed",
        "prediction AS new_prediction",
        "prediction = is_delayed AS is_correct",
        "prediction <> logged_prediction AS is_changed",
    )


def metrics_by_airline(spark: SparkSession, source: str) -> DataFrame:
    """Compute each model's AUC and accuracy by airline; unmatched flights get a null airline."""
    predictions = _read_labelled_predictions(spark, source).selectExpr(
        "prediction_id",
        "flight_id",
        "model_name",
        "margin AS score",
        "prediction",
        "is_delayed",
    )
    valid_predictions = predictions.filter(
        col("prediction").isin(0, 1) & flight.is_number(col("score"))
    )
    airlines = read_flights(spark, source).select("flight_id", "airline")
    return verdicts.auc_and_accuracy(
        salted_join(valid_predictions, airlines, ["flight_id"]),
        by=["model_name", "airline"],
        limits=compute_range_bounds(predictions, "score"),
    )
