from itertools import combinations
from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import FMClassifier, GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame

from blocktime.functions.draws import random_hash
from blocktime.models import factor_machine as factoring
from blocktime.models import inspection
from blocktime.models.backtest import run_backtest
from blocktime.models.experiments import ExperimentConfig, Experiment
from blocktime.models.factor_machine import FactorMachineModel
from blocktime.models.learners import (
    boosted_trees,
    factor_machine,
    linear_svc,
    random_forest,
)
from blocktime.models.store import has_model, load_model, save_model
from blocktime.models.training import DelayModel, TrainingSet, merge_examples
from blocktime.models.validation import CrossValidation, validate
from blocktime.operators import features
from blocktime.operators.balancing import ONE_TO_ONE
from blocktime.operators.categories import NAMES
from blocktime.operators.cleaning import LENIENT
from blocktime.plans.modelling import linear_svc_weights
from blocktime.session import materialize
from blocktime.sources.datasets import read_flights
from tests.helpers import (
    run_reference_sql,
    make_flights_df,
    pairwise_auc,
    get_query_plan,
)


@pytest.fixture(scope="module")
def flights(spark) -> DataFrame:
    """Return synthetic clean flights.

    Delay rates are higher for alternate origins (ranked by traffic) and later departure hours.
    """
    return materialize(
        spark.range(3000, numPartitions=2).selectExpr(
            "id AS flight_id",
            "'Line ' || id % 2 AS airline",
            "int(sqrt(id / 47)) AS origin_no",
            "'O' || origin_no AS origin",
            "'D' || id % 3 AS dest",
            "origin || '-' || dest AS route",
            "int(id % 5) AS dep_hour",
            "500D AS distance",
            "90D AS crs_elapsed_time",
            "int(pmod(hash(id), 100) < 5 + 50 * (origin_no % 2) + 5 * dep_hour) AS is_delayed",
        )
    )


def scores(model: DelayModel, flights: DataFrame) -> np.ndarray:
    return model.score(flights).orderBy("flight_id").toPandas().score.to_numpy()


def fit_unaggregated(
    estimator, training_set: TrainingSet, flights: DataFrame
) -> DelayModel:
    encoded_df = training_set.encoder.transform(flights).withColumnRenamed(
        "is_delayed", "label"
    )
    return DelayModel(training_set.encoder, estimator.fit(materialize(encoded_df)))


def test_boosted_trees_match_on_aggregated_and_unaggregated_examples(flights):
    training_set = TrainingSet.from_flights(flights, features.TREE_FEATURES)
    assert training_set.vectors.count() < flights.count() / 5
    reference_model = fit_unaggregated(
        GBTClassifier(maxIter=3, maxDepth=2, maxBins=400), training_set, flights
    )
    aggregated_model = training_set.fit(boosted_trees(trees=3, depth=2))
    assert scores(aggregated_model, flights) == pytest.approx(
        scores(reference_model, flights)
    )


def test_trees_treat_category_indexes_as_unordered(flights):
    stump = TrainingSet.from_flights(flights, features.TREE_FEATURES).fit(
        boosted_trees(trees=1, depth=1)
    )
    flagged_df = (
        stump.score(flights).where("score > 0.5").select("origin_no").distinct()
    )
    assert sorted(row.origin_no for row in flagged_df.collect()) == [1, 3, 5, 7]


def test_model_is_independent_of_input_partitioning(flights):
    original_scores, repartitioned_scores = (
        scores(
            TrainingSet.from_flights(df, features.ONE_HOT).fit(random_forest(3)),
            flights,
        )
        for df in (flights, flights.repartition(7))
    )
    assert list(original_scores) == list(repartitioned_scores)


def test_model_is_independent_of_default_parallelism(spark, flights):
    high_cardinality_df = flights.withColumn(
        "dest", (flights.flight_id % 401).cast("string")
    )
    spark_conf = spark.sparkContext._jsc.sc().conf()
    results = []
    try:
        for parallelism in (2, 5):
            spark_conf.set("spark.default.parallelism", str(parallelism))
            training_set = TrainingSet.from_flights(
                high_cardinality_df, features.ONE_HOT
            )
            assert parallelism == spark.sparkContext.defaultParallelism
            assert training_set.vectors.rdd.getNumPartitions() > 5
            learners = (random_forest(3), boosted_trees(2, 3))
            results.append(
                [
                    list(scores(training_set.fit(learner), high_cardinality_df))
                    for learner in learners
                ]
            )
    finally:
        spark_conf.remove("spark.default.parallelism")
    assert results[0] == results[1]


def test_random_forest_predicts_true_delay_rate(spark):
    flights = spark.range(80_000).selectExpr(
        *(
            "id AS flight_id",
            "'Line' AS airline",
            "'O' || id % 8 AS origin",
            "'D' AS dest",
        ),
        *("9 AS dep_hour", "500D AS distance", "90D AS crs_elapsed_time"),
        "int(id % 5 = 0) AS is_delayed",
    )
    model = TrainingSet.from_flights(flights, features.ONE_HOT).fit(
        random_forest(50, 10)
    )
    assert scores(model, flights.where("flight_id < 8")) == pytest.approx(
        [0.2] * 8, abs=0.02
    )


def test_factorization_machine_is_independent_of_partition_count(flights, monkeypatch):
    high_cardinality_df = flights.withColumn(
        "dest", (flights.flight_id % 401).cast("string")
    )
    training_set = TrainingSet.from_flights(
        high_cardinality_df, features.SCALED_FEATURES
    )
    results = {}
    spy = mock.Mock(wraps=factoring._total_gradient)
    monkeypatch.setattr(factoring, "_total_gradient", spy)
    for rows_per_task in (10_000, 700):
        monkeypatch.setattr(factoring, "MIN_ROWS_PER_TASK", rows_per_task)
        model = training_set.fit(factor_machine(step=0.05, iterations=3))
        results[spy.call_args.args[0].getNumPartitions()] = scores(
            model, high_cardinality_df
        )
    assert results[4] == pytest.approx(results[1])


def test_tree_max_bins_covers_every_category_level(flights):
    high_cardinality_df = flights.withColumn("origin", flights.flight_id.cast("string"))
    model = TrainingSet.from_flights(high_cardinality_df, features.TREE_FEATURES).fit(
        boosted_trees(1, 1)
    )
    assert model.classifier.getMaxBins() == 3000


def test_factorization_machine_scores_match_model_equation(spark):
    rng = np.random.default_rng(4)
    coefficients = rng.normal(size=(3, 7))
    vectors = rng.random((20, 6)) * (rng.random((20, 6)) < 0.5)
    vectors[0] = 0
    rows = [
        (Vectors.sparse(6, {i: v for i, v in enumerate(x) if v}),) for x in vectors[:10]
    ]
    rows += [(Vectors.dense(x),) for x in vectors[10:]]
    model = FactorMachineModel(coefficients.tolist())
    linear = coefficients[0]
    factors = coefficients[1:].T
    for row in model.transform(spark.createDataFrame(rows, ["features"])).collect():
        x = row.features.toArray()
        interactions = sum(
            factors[i] @ factors[j] * x[i] * x[j] for i, j in combinations(range(6), 2)
        )
        margin = linear[-1] + linear[:-1] @ x + interactions
        assert row.probability[1] == pytest.approx(1 / (1 + np.exp(-margin)))


def test_weighted_factorization_machine_matches_spark_ml_on_unaggregated_rows(flights):
    training_set = TrainingSet.from_flights(flights, features.SCALED_FEATURES)
    estimator = FMClassifier(factorSize=4, stepSize=0.05, maxIter=40, seed=42)
    reference_scores = scores(
        fit_unaggregated(estimator, training_set, flights), flights
    )
    weighted_scores = scores(
        training_set.fit(factor_machine(step=0.05, iterations=40)), flights
    )
    labels = flights.orderBy("flight_id").toPandas().is_delayed
    losses = [
        -np.log(np.where(labels, probs, 1 - probs)).mean()
        for probs in (weighted_scores, reference_scores)
    ]
    assert losses[0] == pytest.approx(losses[1], abs=0.003)
    assert abs(weighted_scores - reference_scores).mean() < 0.02


@pytest.mark.parametrize(
    ("feature_set", "learner"),
    [
        (features.TREE_FEATURES, boosted_trees(2, 2)),
        (features.SCALED_FEATURES, factor_machine(0.1, iterations=2)),
    ],
)
def test_model_save_and_load_preserves_scores(
    spark, flights, out, feature_set, learner
):
    model = TrainingSet.from_flights(flights, feature_set).fit(learner)
    path = out.path("model")
    assert not has_model(spark, path)
    save_model(spark, model, path)
    assert list(scores(load_model(spark, path), flights)) == list(
        scores(model, flights)
    )


def test_cross_validation_excludes_held_out_fold_from_training(flights):
    flipped_labels_df = flights.selectExpr(
        *features.TREE_FEATURES.columns,
        "int(flight_id % 7 < 3) AS fold",
        "int(origin_no % 2 = fold) AS is_delayed",
    )
    examples_df = materialize(
        merge_examples(flipped_labels_df, [*features.TREE_FEATURES.columns, "fold"])
    )
    result = validate(
        examples_df, features.TREE_FEATURES, [boosted_trees(1, 1)], CrossValidation(2)
    )
    assert result.fold_areas == [[0, 0]]


def test_staged_metrics_match_model_with_fewer_trees(flights):
    examples_df = materialize(merge_examples(flights, features.TREE_FEATURES.columns))
    training_set = TrainingSet.from_examples(examples_df, features.TREE_FEATURES)
    staged_df = inspection.metrics_by_tree_count(
        training_set.fit(boosted_trees(3, 2)), examples_df, "dest"
    )
    actual = staged_df.where("trees = 2 AND dest = 'D0'").first()
    scored = (
        training_set.fit(boosted_trees(2, 2))
        .score(flights.where("dest = 'D0'"))
        .toPandas()
    )
    expected_loss = -np.log(
        np.where(scored.is_delayed, scored.score, 1 - scored.score)
    ).mean()
    assert actual.log_loss == pytest.approx(expected_loss)
    assert actual.auc == pytest.approx(pairwise_auc(scored.is_delayed, scored.score))


def test_example_scores_are_joined_to_flights_without_a_shuffle(
    spark, awkward_source, out
):
    config = ExperimentConfig(features.ONE_HOT, LENIENT, balance=ONE_TO_ONE)
    experiment = Experiment(read_flights(spark, awkward_source), config, out)
    model = experiment.train(linear_svc(iterations=3))
    join_keys = [*features.ONE_HOT.columns, "role", "is_delayed"]
    expected_df = experiment.flights.join(
        experiment.test(model, linear_svc()), join_keys, "left"
    )
    scored_df = experiment.all_flights(score=model)
    plan = get_query_plan(scored_df, "simple")
    assert plan.count("FileScan") == 1 and "Exchange hashpartitioning" not in plan
    assert sorted(scored_df.collect()) == sorted(
        expected_df.select(*scored_df.columns).collect()
    )


def test_flights_with_an_infinite_feature_are_counted(spark, out):
    raw_df = make_flights_df(
        spark, [{}, {"distance": np.inf}, {"crs_elapsed_time": np.inf}] * 4
    )
    Experiment(raw_df, ExperimentConfig(features.ONE_HOT, LENIENT), out)
    assert out.figures()["infinite_feature_flights"] == 8


def test_permutation_lowers_auc_only_for_features_the_model_uses(flights):
    model = TrainingSet.from_flights(flights, features.TREE_FEATURES).fit(
        boosted_trees(trees=1, depth=1)
    )
    actual = (
        inspection.permutation_importance(model, flights)
        .toPandas()
        .set_index("feature")
    )
    scored = model.score(flights).toPandas()
    assert set(actual.scored_rows) == {3000}
    assert np.allclose(actual.base_auc, pairwise_auc(scored.is_delayed, scored.score))
    assert actual.shuffled_auc["origin"] == pytest.approx(0.5, abs=0.04)
    assert list(actual.importance.drop("origin")) == [0] * 5
    assert inspection.permutation_importance(
        model, flights.where("is_delayed = 1")
    ).isEmpty()


@pytest.mark.parametrize(("size", "per_task"), [(3000, 500), (24, 1)])
def test_cyclic_permutation_is_preserved_across_partitions(
    flights, monkeypatch, size, per_task
):
    model = TrainingSet.from_flights(flights, features.TREE_FEATURES).fit(
        boosted_trees(trees=1, depth=1)
    )
    test_df = flights.where(f"flight_id % {3000 // size} = 0")
    spy = mock.Mock(wraps=inspection.merge_examples)
    monkeypatch.setattr(inspection, "merge_examples", spy)
    monkeypatch.setattr(inspection, "SHUFFLED_FLIGHTS_PER_TASK", per_task)
    actual = (
        inspection.permutation_importance(model, test_df)
        .where("feature = 'origin'")
        .first()
    )
    assert spy.call_args_list[0].args[0].rdd.getNumPartitions() == size // per_task
    ordered = model.score(test_df).orderBy(random_hash("permutation")).toPandas()
    expected_auc = pairwise_auc(
        ordered.is_delayed, ordered.score.shift(-1, fill_value=ordered.score[0])
    )
    assert (actual.scored_rows, actual.shuffled_auc) == (
        size,
        pytest.approx(expected_auc, abs=1e-12),
    )


@pytest.mark.parametrize(
    ("feature_set", "learner"),
    [
        (features.TREE_FEATURES, boosted_trees(3, 4)),
        (features.ONE_HOT, linear_svc(iterations=3)),
    ],
)
def test_permuted_rows_are_scored_before_aggregation(
    flights, monkeypatch, feature_set, learner
):
    input_df = flights.withColumn(
        "distance", 100.0 * (flights.flight_id % 7 + flights.is_delayed)
    )
    input_df = input_df.replace(700.0, np.inf, "distance")
    model = TrainingSet.from_flights(input_df, feature_set).fit(learner)
    spy = mock.Mock(wraps=inspection.merge_examples)
    monkeypatch.setattr(inspection, "merge_examples", spy)
    monkeypatch.setattr(inspection, "SHUFFLED_FLIGHTS_PER_TASK", 1000)
    actual_df = inspection.permutation_importance(model, input_df).select(
        "feature", "shuffled_auc"
    )
    group_keys = {name for call in spy.call_args_list for name in call.args[1]}
    assert group_keys.isdisjoint(feature_set.columns)
    ordered = input_df.orderBy(random_hash("permutation")).toPandas()
    permuted = [
        ordered.assign(mixed=name, **{name: np.roll(ordered[name], -1)})
        for name in feature_set.columns
    ]
    scored = model.score(
        flights.sparkSession.createDataFrame(pd.concat(permuted))
    ).toPandas()
    expected = {
        name: pairwise_auc(group.is_delayed, group.score)
        for name, group in scored.groupby("mixed")
    }
    assert dict(actual_df.collect()) == pytest.approx(expected, abs=1e-12)


def test_backtest_trains_only_on_earlier_quarters(flights):
    # The first quarter has no delays, and the last has an unseen airline and flipped labels.
    dated_df = flights.selectExpr(
        *("flight_id", "origin", "dest", "dep_hour", "distance", "crs_elapsed_time"),
        "pmod(hash(flight_id, 1), 4) AS part",
        "make_date(2023, 3 * part + 2, 9) AS fl_date",
        "IF(part = 3 AND dest = 'D0', 'New', airline) AS airline",
        "CASE part WHEN 0 THEN 0 WHEN 3 THEN 1 - is_delayed ELSE is_delayed END AS is_delayed",
    )
    learner = boosted_trees(2, 2)
    scored_df, quarters_df = run_backtest(dated_df, features.TREE_FEATURES, learner)
    expected_statuses = {
        (0, "no_model"),
        (1, "no_model"),
        (2, "scored"),
        (3, "scored"),
        (3, "unseen"),
    }
    assert set(scored_df.select("part", "status").collect()) == expected_statuses
    model = TrainingSet.from_flights(
        dated_df.where("part < 3"), features.TREE_FEATURES
    ).fit(learner)
    last_quarter = scored_df.where("part = 3").orderBy("flight_id").toPandas()
    np.testing.assert_array_equal(
        last_quarter.score, scores(model, dated_df.where("part = 3"))
    )

    metrics = quarters_df.collect()
    scored_flights = last_quarter.dropna()
    assert [row.quarter_start.month for row in metrics] == [1, 4, 7, 10]
    assert metrics[0][1:] == (0, 0, None, None)
    assert metrics[3][1:3] == (3000 - len(last_quarter), len(scored_flights))
    assert (
        0.5
        > metrics[3].auc
        == pytest.approx(pairwise_auc(scored_flights.is_delayed, scored_flights.score))
    )


def minimise_hinge_loss(signed_features: np.ndarray, weights: np.ndarray) -> float:
    """Minimise the weighted hinge loss by iteratively reweighted least squares."""
    slack = np.ones(len(weights))
    for _ in range(100):
        scale = np.maximum(abs(slack), 1e-4)
        weighted_features = signed_features.T * weights / scale
        normal_matrix = weighted_features @ signed_features + 1e-9 * np.eye(
            signed_features.shape[1]
        )
        slack = 1 - signed_features @ np.linalg.solve(
            normal_matrix, weighted_features @ (1 + scale)
        )
    return weights @ np.maximum(slack, 0)


def test_linear_svc_weights_achieve_near_optimal_hinge_loss(spark, small_source, out):
    clean = run_reference_sql("clean_strict", small_source).assign(intercept=1)
    terms = linear_svc_weights(spark, small_source, out.folder).toPandas()
    assert len(terms) == sum(clean[name].nunique() for name in NAMES) + 4
    feature_values = [
        clean[feature] == category if feature in NAMES else clean[feature]
        for feature, category in zip(terms.feature, terms.category)
    ]
    signed_features = (
        np.array(feature_values, dtype=float) * (2 * clean.is_delayed.to_numpy() - 1)
    ).T
    weights = 0.5 / clean.groupby("is_delayed").flight_id.transform("size").to_numpy()
    loss = weights @ np.maximum(1 - signed_features @ terms.weight, 0)
    assert loss == pytest.approx(out.figures()["objective"])
    assert loss - minimise_hinge_loss(signed_features, weights) < 0.02
