"""End-to-end modelling jobs, from raw flights to classifier evaluation or scoring.

Jobs with a train/test split return every clean flight with its ``role``. Only test flights are
scored, and only if all their categories were seen in training. These jobs write ``test_scores``,
``test_metrics``, ``confusion_matrix``, ``roc_points`` and ``precision_recall_points`` (the two
comparison jobs write ``test_scores`` and ``comparison``), and report dataset sizes, class balance,
validation AUCs and timings.
"""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from blocktime.models import inspection, timetable
from blocktime.models.backtest import run_backtest
from blocktime.models.experiments import ExperimentConfig, Experiment
from blocktime.models.learners import (
    Learner,
    boosted_trees,
    factor_machine,
    linear_svc,
    random_forest,
)
from blocktime.models.store import load_model, save_model
from blocktime.models.training import FLIGHT_COUNT_COL, TrainingSet, merge_examples
from blocktime.models.validation import (
    CrossValidation,
    SampledHoldOut,
    mean_area,
    validate,
)
from blocktime.operators import balancing, cleaning, features, verdicts
from blocktime.operators.balancing import ClassCounts, by_class
from blocktime.operators.joins import LookupTable
from blocktime.operators.sampling import TEST, TRAIN
from blocktime.session import materialize
from blocktime.sources.datasets import MissingInputError, read_flights, read_timetable
from blocktime.sources.literals import demo_flights
from blocktime.sources.output import Output, log_preview

log = logging.getLogger("blocktime")

TREE_DESIGN = ExperimentConfig(features.TREE_FEATURES)
CV_TREE_DESIGN = replace(TREE_DESIGN, validation=CrossValidation(2))
CAPPED_TREE_DESIGN = replace(CV_TREE_DESIGN, balance=balancing.CAPPED_ONE_TO_TWO)
FM_DESIGN = ExperimentConfig(features.SCALED_FEATURES, validation=CrossValidation(3))


def _create_experiment(
    spark: SparkSession, source: str, output: str | None, design: ExperimentConfig
) -> Experiment:
    return Experiment(read_flights(spark, source), design, Output(spark, output))


def _train_and_test(experiment: Experiment, learner: Learner) -> DataFrame:
    return experiment.all_verdicts(experiment.run(learner))


def _search_threshold(scores: DataFrame, percents: Sequence[int], out: Output) -> int:
    sweep = out.write(
        "threshold_sweep",
        verdicts.threshold_sweep(scores, [], FLIGHT_COUNT_COL, percents),
    )
    log_preview("accuracy by threshold", sweep.orderBy("threshold_pct"))
    best = verdicts.select_best_threshold(sweep, []).first()
    out.report(threshold_search=best.asDict())
    return best.best_threshold_pct


def compare_models_baseline(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compare a random forest, boosted trees and a linear SVC without class balancing.

    If the input is missing, logs a warning and falls back to a small demo dataset.
    """
    try:
        flights = read_flights(spark, source)
    except MissingInputError:
        log.warning("No flights found at %s; using demonstration rows instead.", source)
        flights = demo_flights(spark)
    config = ExperimentConfig(features.ONE_HOT, cleaning.BASELINE)
    experiment = Experiment(flights, config, Output(spark, output))
    learners = {
        "forest_score": random_forest(),
        "boosted_score": boosted_trees(trees=10),
        "svc_margin": linear_svc(),
    }
    return experiment.all_flights(**experiment.compare(learners))


def compare_models_balanced(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compare the three classifiers with a balanced training set and a time bin feature."""
    config = ExperimentConfig(
        features.ONE_HOT_WITH_TIME_BIN, cleaning.LENIENT, balance=balancing.ONE_TO_ONE
    )
    experiment = _create_experiment(spark, source, output, config)
    learners = {
        "forest_score": random_forest(trees=50, depth=10),
        "boosted_score": boosted_trees(),
        "svc_margin": linear_svc(),
    }
    return experiment.all_flights(**experiment.compare(learners))


def tuned_boosting_seasonal(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Train boosted trees with added route and calendar features, tuning depth on a 20% sample."""
    config = ExperimentConfig(
        features.SEASONAL_FEATURES,
        cleaning.SEASONAL_BINNED,
        balance=balancing.ONE_TO_ONE,
        validation=SampledHoldOut(),
    )
    experiment = _create_experiment(spark, source, output, config)
    trial = experiment.run(boosted_trees(depth=5), boosted_trees(depth=8))
    best_depth = lit(trial.learner.params["maxDepth"])
    return experiment.all_verdicts(trial).withColumn("best_depth", best_depth)


def factor_machine_cross_validated(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Train a factorization machine, tuning its step size by three-fold cross-validation."""
    experiment = _create_experiment(spark, source, output, FM_DESIGN)
    trial = experiment.run(factor_machine(step=0.01), factor_machine(step=0.1))
    best_step = lit(trial.learner.params["stepSize"])
    return experiment.all_verdicts(trial).withColumn("best_step", best_step)


def factor_machine_capped(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Train a factorization machine on a size-capped, evenly balanced training set."""
    config = replace(FM_DESIGN, balance=balancing.CAPPED_ONE_TO_ONE)
    learner = factor_machine(step=0.05, iterations=20)
    return _train_and_test(_create_experiment(spark, source, output, config), learner)


def boosting_on_tenth(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Train and test boosted trees on a random 10% sample of clean flights, as a quick trial."""
    config = replace(CV_TREE_DESIGN, sample=0.1)
    return _train_and_test(
        _create_experiment(spark, source, output, config), boosted_trees()
    )


def boosting_balanced(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Train boosted trees with on-time flights undersampled to a 1:1 class ratio."""
    config = replace(CV_TREE_DESIGN, balance=balancing.ONE_TO_ONE)
    return _train_and_test(
        _create_experiment(spark, source, output, config), boosted_trees()
    )


def boosting_capped(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Train boosted trees on a size-capped set with a 2:1 ratio of on-time to delayed flights."""
    return _train_and_test(
        _create_experiment(spark, source, output, CAPPED_TREE_DESIGN), boosted_trees()
    )


def boosting_threshold_search(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Train boosted trees on a capped set and find the most accurate threshold in [0.10, 0.90]."""
    experiment = _create_experiment(spark, source, output, CAPPED_TREE_DESIGN)
    _, model, scores = experiment.run(boosted_trees())
    best_threshold_pct = _search_threshold(scores, range(10, 95, 5), experiment.output)
    flights = experiment.all_flights(score=model)
    return flights.withColumn("best_threshold_pct", lit(best_threshold_pct))


def boosting_threshold_applied(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Train boosted trees on a capped set and predict at the most accurate threshold and 0.55."""
    experiment = _create_experiment(spark, source, output, CAPPED_TREE_DESIGN)
    _, model, scores = experiment.run(boosted_trees(trees=10))
    best_threshold_pct = _search_threshold(
        scores, verdicts.THRESHOLD_PERCENTS, experiment.output
    )
    final_prediction = verdicts.predict_at_threshold(verdicts.FINAL_THRESHOLD_PERCENT)
    predictions = scores.withColumn("prediction", final_prediction)
    experiment.output.write_all(
        final_accuracy=verdicts.accuracy(predictions, flights_per_row=FLIGHT_COUNT_COL),
        final_confusion_matrix=verdicts.confusion_matrix(
            predictions, flights_per_row=FLIGHT_COUNT_COL
        ),
    )
    prediction_columns = {
        "best_threshold_pct": lit(best_threshold_pct),
        "best_prediction": verdicts.predict_at_threshold(best_threshold_pct),
        "final_prediction": final_prediction,
    }
    return experiment.all_flights(score=model).withColumns(prediction_columns)


def boosting_class_weighted(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Train boosted trees with smoothed class weights instead of undersampling on-time flights."""
    experiment = _create_experiment(spark, source, output, TREE_DESIGN)
    balance = experiment.class_balance
    class_weight = by_class(balance["on_time_weight"], balance["delayed_weight"])
    learner = boosted_trees()
    model = experiment.train(learner, class_weight)
    experiment.test(model, learner)
    return experiment.all_flights(score=model).select(
        "flight_id", "role", "is_delayed", class_weight.alias("class_weight"), "score"
    )


def boosting_round_curve(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute log loss and AUC over 20 boosting rounds to show where they stop improving."""
    experiment = _create_experiment(spark, source, output, TREE_DESIGN)
    model = experiment.train(boosted_trees())
    return (
        inspection.metrics_by_tree_count(
            model, experiment.examples(TRAIN, TEST), "role"
        )
        .groupBy(col("trees").alias("boosting_round"))
        .pivot("role", [TRAIN, TEST])
        .agg(F.max("log_loss").alias("log_loss"), F.max("auc").alias("auc"))
    )


def feature_importance(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute permutation feature importance for boosted trees as the drop in test AUC.

    Returns no rows if the training flights or the scored test flights are missing a class.
    """
    experiment = _create_experiment(spark, source, output, TREE_DESIGN)
    has_both_classes = all(ClassCounts.of(experiment.examples(TRAIN), FLIGHT_COUNT_COL))
    test_flights = experiment.flights.filter((col("role") == TEST) & has_both_classes)
    return inspection.permutation_importance(
        experiment.train(boosted_trees()), test_flights
    )


def backtest_by_quarter(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Backtest boosted trees, scoring each quarter with a model trained only on earlier flights.

    Writes each quarter's training size, scored rows, AUC and accuracy to ``quarters``, sorted by
    date.
    """
    clean = cleaning.STRICT.clean(read_flights(spark, source))
    flights, quarters = run_backtest(clean, features.TREE_FEATURES, boosted_trees())
    log_preview("quarters", Output(spark, output).write("quarters", quarters))
    return flights.select("flight_id", "quarter_start", "is_delayed", "status", "score")


def cross_validation_scores(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute out-of-fold scores for every clean flight using boosted trees and two folds."""
    validation = CrossValidation(2)
    clean = cleaning.STRICT.clean(read_flights(spark, source)).withColumn(
        "fold", validation.fold()
    )
    examples = materialize(
        merge_examples(clean, [*features.TREE_FEATURES.columns, "fold"])
    )
    scores, [fold_aucs] = validate(
        examples, features.TREE_FEATURES, [boosted_trees()], validation
    )
    Output(spark, output).report(fold_auc=fold_aucs, mean_auc=mean_area(fold_aucs))
    join_keys = [*features.TREE_FEATURES.columns, "fold", "is_delayed"]
    scored = LookupTable.measure(scores.select(*join_keys, "score"), join_keys).attach(
        clean
    )
    return scored.select("flight_id", "fold", "is_delayed", "score")


def linear_svc_weights(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return the airline, airport and hour coefficients of a converged linear SVC.

    Both classes are weighted equally in the hinge loss. Returns no rows if a class is missing.
    """
    clean = cleaning.STRICT.clean(read_flights(spark, source))
    examples = materialize(merge_examples(clean, features.ONE_HOT.columns))
    counts = ClassCounts.of(examples, FLIGHT_COUNT_COL)
    class_weight = by_class(*[sum(counts) / (2 * max(count, 1)) for count in counts])
    train_examples = examples if all(counts) else examples.limit(0)
    training_set = TrainingSet.from_examples(
        train_examples, features.ONE_HOT, class_weight
    )
    model = training_set.fit(linear_svc(iterations=500, tolerance=1e-4))
    if model.classifier is not None:
        summary = model.classifier.summary()
        Output(spark, output).report(
            iterations=summary.totalIterations, objective=summary.objectiveHistory[-1]
        )
    return inspection.get_linear_weights(model)


def score_upcoming_flights(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Predict the delay probability of each flight in the upcoming timetable.

    Uses the saved model at the path ``model``. If no path is given, a model is first trained on
    all historical flights and saved as ``model`` in the output directory.
    """
    out = Output(spark, output)
    upcoming = read_timetable(spark, source)
    if model is None:
        model = out.path("model")
        save_model(
            spark, timetable.train_on_history(read_flights(spark, source)), model
        )
    scored = timetable.score_timetable(load_model(spark, model), upcoming)
    return out.write("scored_timetable", scored)
