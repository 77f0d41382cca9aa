"""Walk-forward backtesting: score each quarter with a model trained only on earlier quarters."""

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_from_unix_date, expr, trunc, unix_date

from blocktime.models.learners import Learner
from blocktime.models.training import FLIGHT_COUNT_COL, TrainingSet, merge_examples
from blocktime.operators import verdicts
from blocktime.operators.features import FeatureSet
from blocktime.operators.joins import LookupTable
from blocktime.session import run_concurrently, materialize
from blocktime.sources.literals import create_literal_df

MAX_CONCURRENT_FITS = 4


class BacktestResult(NamedTuple):
    """The ``flights`` with ``status`` and ``score``, plus per-quarter row counts and metrics."""

    flights: DataFrame
    quarters: DataFrame


def run_backtest(
    clean_flights: DataFrame, feature_set: FeatureSet, learner: Learner
) -> BacktestResult:
    """Backtest by quarter, aggregating flights once into examples for all fitting and scoring."""
    spark = clean_flights.sparkSession
    # Represent a quarter by its start in epoch days, since Python cannot hold every Spark date.
    with_quarter = clean_flights.withColumn(
        "quarter", unix_date(trunc("fl_date", "quarter"))
    )
    join_keys = [*feature_set.columns, "quarter", "is_delayed"]
    examples = materialize(merge_examples(with_quarter, join_keys[:-1]))
    class_counts = merge_examples(examples, ["quarter"], FLIGHT_COUNT_COL).collect()
    history = {
        row.quarter: [prior for prior in class_counts if prior.quarter < row.quarter]
        for row in class_counts
    }
    eligible_quarters = [
        q
        for q in sorted(history)
        if len({prior.is_delayed for prior in history[q]}) == 2
    ]

    def fit_and_score(quarter: int) -> DataFrame:
        training_set = TrainingSet.from_examples(
            examples.filter(f"quarter < {quarter}"), feature_set
        )
        scored = training_set.fit(learner).score(
            examples.filter(f"quarter = {quarter}")
        )
        return materialize(
            scored.withColumn("status", expr("nvl2(score, 'scored', 'unseen')"))
        )

    unscored = examples.filter(~col("quarter").isin(eligible_quarters))
    score_dfs = run_concurrently(
        spark,
        [partial(fit_and_score, q) for q in reversed(eligible_quarters)],
        MAX_CONCURRENT_FITS,
    )
    score_dfs.append(
        unscored.selectExpr("*", "double(NULL) AS score", "'no_model' AS status")
    )
    scores = reduce(DataFrame.unionByName, score_dfs)

    predicted_label = (col("score") > learner.undecided_score).cast("int")
    predictions = scores.filter("score IS NOT NULL").withColumn(
        "prediction", predicted_label
    )
    training_sizes = [
        (q, sum(prior[FLIGHT_COUNT_COL] for prior in rows))
        for q, rows in history.items()
    ]
    quarters = (
        create_literal_df(spark, training_sizes, "quarter int, training_flights bigint")
        .join(
            verdicts.auc_and_accuracy(predictions, ["quarter"], FLIGHT_COUNT_COL),
            "quarter",
            "left",
        )
        .selectExpr(
            *("date_from_unix_date(quarter) AS quarter_start", "training_flights"),
            *("zeroifnull(scored_rows) AS scored_rows", "auc", "accuracy"),
        )
    )
    flights = LookupTable.measure(scores.drop(FLIGHT_COUNT_COL), join_keys).attach(
        with_quarter
    )
    flights = flights.withColumn("quarter_start", date_from_unix_date("quarter"))
    return BacktestResult(flights, quarters.orderBy("quarter_start"))
