"""Test the learners for sparse one-hot vectors. All flight data here is synthetic."""

from glob import glob
from unittest import mock

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from blocktime.models import blocks, inspection, trees
from blocktime.models.factor_machine import FactorizationMachine
from blocktime.models.learners import (
    Learner,
    boosted_trees,
    factor_machine,
    random_forest,
)
from blocktime.models.splits import BINS_PER_SLOT, Bins, SplitHistogram, Tree
from blocktime.models.store import load_model, save_model
from blocktime.models.training import DelayModel, TrainingSet, merge_examples
from blocktime.operators.features import FeatureSet
from blocktime.plans.modelling import compare_models_balanced
from blocktime.session import materialize
from tests.helpers import make_flight_rows, pairwise_auc, write_table

MIXED_FEATURES = FeatureSet(("origin",), ("dep_hour", "distance"))
ROUTE_FEATURES = FeatureSet(("route",), ("distance",))


@pytest.fixture(scope="module")
def flights(spark) -> DataFrame:
    """Flights whose delay risk depends on every feature, with negative, zero and positive values."""
    delay_risk = "5 + 4 * pmod(hash(id, 1), 9) + 5 * abs(dep_hour - 1) + distance / 20"
    return materialize(
        spark.range(6000, numPartitions=2).selectExpr(
            "id AS flight_id",
            "'O' || pmod(hash(id, 1), 9) AS origin",
            "pmod(hash(id, 2), 7) - 3 AS dep_hour",
            "100D * pmod(hash(id, 3), 5) AS distance",
            f"int(pmod(hash(id), 100) < {delay_risk}) AS is_delayed",
        )
    )


def scores(model: DelayModel, flights: DataFrame) -> np.ndarray:
    return model.score(flights).orderBy("flight_id").toPandas().score.to_numpy()


def test_boosting_scores_match_spark_gbt_classifier(flights):
    training = TrainingSet.from_flights(flights, MIXED_FEATURES)
    spark_model = GBTClassifier(maxIter=4, maxDepth=4, weightCol="weight").fit(
        training.vectors
    )
    expected = scores(DelayModel(training.encoder, spark_model), flights)
    assert scores(training.fit(boosted_trees(4, 4)), flights) == pytest.approx(expected)


def test_high_cardinality_routes_use_few_partitions_and_allow_single_route_splits(
    spark,
):
    flights = spark.range(40_200).selectExpr(
        *("id AS flight_id", "'R' || least(id, 40000) AS route", "500D AS distance"),
        "int(id >= 40000) AS is_delayed",
    )
    training = TrainingSet.from_flights(flights, ROUTE_FEATURES)
    assert training.vectors.rdd.getNumPartitions() == 8
    predicted_delays = (
        training.fit(boosted_trees(2, 2)).score(flights).where("score > 0.5")
    )
    assert predicted_delays.groupBy("route").count().collect() == [("R40000", 200)]


def test_continuous_feature_gets_equal_weight_bins(spark):
    df = spark.range(1, 4801).selectExpr(
        "array(3) AS slots",
        "array(double(id)) AS slot_values",
        "IF(id > 3200, 2D, 1D) AS weight",
    )
    values = np.arange(4801.0)[None]
    bin_indices = Bins.fit(df).find(
        blocks.PaddedVectors(np.full(values.shape, 3), values)
    )
    assert bin_indices[0, 0] == BINS_PER_SLOT
    assert list(np.bincount(bin_indices[0, 1:])) == [200] * 16 + [100] * 16


@pytest.mark.parametrize(
    "learner",
    [boosted_trees(11, 1), random_forest(3, 2)],
    ids=lambda learner: learner.name,
)
def test_tree_scores_are_unchanged_by_parallelism_and_save_load(
    flights, out, monkeypatch, learner
):
    monkeypatch.setattr("blocktime.models.training.MIN_VALUES_PER_TASK", 2000)
    training = TrainingSet.from_flights(flights, MIXED_FEATURES)
    assert training.vectors.rdd.getNumPartitions() == 3
    expected = scores(training.fit(learner), flights)
    monkeypatch.setattr(trees, "MIN_ROWS_PER_TASK", 1)
    monkeypatch.setattr(blocks, "SHARES_PER_TASK", 2)
    save_model(out.spark, training.fit(learner), out.path("model"))
    assert list(scores(load_model(out.spark, out.path("model")), flights)) == list(
        expected
    )


def get_shuffle_ids_on_disk(spark) -> set[str]:
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    paths_by_dir = [
        glob(f"{folder}/*/shuffle_*.data") for folder in disk_manager.localDirsString()
    ]
    return {path.split("_")[-3] for paths in paths_by_dir for path in paths}


def count_leftover_shuffles(learner: Learner, flights: DataFrame, monkeypatch) -> int:
    monkeypatch.setattr("blocktime.models.training.MIN_VALUES_PER_TASK", 2000)
    training = TrainingSet.from_flights(flights, MIXED_FEATURES)
    assert training.vectors.rdd.getNumPartitions() == 3
    existing_ids = get_shuffle_ids_on_disk(flights.sparkSession)
    training.fit(learner)
    return len(get_shuffle_ids_on_disk(flights.sparkSession) - existing_ids)


def test_tree_training_cleans_up_per_level_shuffle_files(flights, monkeypatch):
    monkeypatch.setattr(trees, "MIN_ROWS_PER_TASK", 1)
    # Only the few shuffles from fitting the bins may remain, and none from the 24 tree levels.
    assert count_leftover_shuffles(boosted_trees(8, 3), flights, monkeypatch) < 10


def test_all_zero_vectors_produce_single_leaf(spark):
    flights = spark.range(4).selectExpr(
        "id AS flight_id", "'R' AS route", "0D AS distance", "int(id = 0) AS is_delayed"
    )
    model = TrainingSet.from_flights(flights, ROUTE_FEATURES).fit(boosted_trees(1))
    assert scores(model, flights) == pytest.approx([1 / (1 + np.e)] * 4)


def test_metrics_by_tree_count_supports_one_hot_trees(flights):
    examples = materialize(
        merge_examples(flights, MIXED_FEATURES.columns).withColumn("part", lit(0))
    )
    training = TrainingSet.from_examples(examples, MIXED_FEATURES)
    metrics_df = inspection.metrics_by_tree_count(
        training.fit(boosted_trees(3, 2)), examples, "part"
    )
    scored = training.fit(boosted_trees(2, 2)).score(flights).toPandas()
    log_loss = -np.log(
        np.where(scored.is_delayed, scored.score, 1 - scored.score)
    ).mean()
    actual = metrics_df.where("trees = 2").select("log_loss", "auc").first()
    assert actual == pytest.approx(
        (log_loss, pairwise_auc(scored.is_delayed, scored.score))
    )


def test_fm_collects_one_result_per_iteration_regardless_of_task_count(
    flights, monkeypatch
):
    monkeypatch.setattr("blocktime.models.training.MIN_VALUES_PER_TASK", 2000)
    monkeypatch.setattr("blocktime.models.factor_machine.MIN_ROWS_PER_TASK", 1)
    training = TrainingSet.from_flights(flights, MIXED_FEATURES)
    assert training.vectors.rdd.getNumPartitions() == 3
    original_collect, collected = RDD.collect, []

    def record_collect(rdd: RDD) -> list:
        collected.append(original_collect(rdd))
        return collected[-1]

    monkeypatch.setattr(RDD, "collect", record_collect)
    training.fit(factor_machine(step=0.05, iterations=2))
    assert list(map(len, collected)) == [1, 1]


def test_fm_collects_coefficients_once_regardless_of_iteration_count(
    flights, monkeypatch
):
    training = TrainingSet.from_flights(flights, MIXED_FEATURES)
    original_collect, collected = RDD.collect, []

    def record_collect(rdd: RDD) -> list:
        collected.append(original_collect(rdd))
        return collected[-1]

    monkeypatch.setattr(RDD, "collect", record_collect)
    model = training.fit(factor_machine(step=0.05, iterations=12)).classifier
    matrices = [result.tolist() for [result] in collected if result is not None]
    assert matrices == [model.getOrDefault(model.coefficients)]


def test_gradient_descent_stops_on_convergence(flights):
    vectors = TrainingSet.from_flights(flights, MIXED_FEATURES).vectors
    converged = FactorizationMachine(tol=10.0).fit(vectors)
    one_step = FactorizationMachine(maxIter=1).fit(vectors)
    assert converged.getOrDefault("coefficients") == one_step.getOrDefault(
        "coefficients"
    )


def test_gradient_descent_cleans_up_shuffle_files(flights, monkeypatch):
    monkeypatch.setattr("blocktime.models.factor_machine.MIN_ROWS_PER_TASK", 1)
    # Only the shuffle that counts the examples may remain.
    assert (
        count_leftover_shuffles(
            factor_machine(step=0.05, iterations=13), flights, monkeypatch
        )
        <= 1
    )


def test_random_forest_bootstraps_billion_flights_without_expanding_rows(
    spark, monkeypatch
):
    examples = spark.range(2).selectExpr(
        *(
            "id AS flight_id",
            "'R' AS route",
            "500D AS distance",
            "int(id) AS is_delayed",
        ),
        "IF(id = 1, 200000000L, 800000000L) AS flights",
    )
    monkeypatch.delattr(TrainingSet, "_single_flights")
    model = TrainingSet.from_examples(examples, ROUTE_FEATURES).fit(
        random_forest(400, 2)
    )
    delay_rates = [tree.means[0] for tree in model.classifier._arrays()[1]]
    assert np.std(delay_rates) == pytest.approx(np.sqrt(0.2 * 0.8 / 1e9), rel=0.15)
    assert scores(model, examples) == pytest.approx([0.2, 0.2], abs=1e-5)


def test_random_forest_aggregates_only_sampled_rows_and_candidate_features(monkeypatch):
    binned = np.arange(40_000, dtype=np.uint16).reshape(4, -1) % 400
    root = Tree(*np.zeros((3, 1), int), np.zeros(1), open_nodes=1)

    def build_histogram(num_candidates: int, weight: float) -> set[tuple]:
        block = binned, np.arange(10_000) % 3 == 0, np.full(10_000, weight)
        return set(
            zip(
                *trees._build_bootstrap_histogram(
                    42, np.arange(400), 400, num_candidates, 0, root, block
                )
            )
        )

    assert build_histogram(20, weight=0.0) == set()
    full_histogram = build_histogram(400, weight=1.0)
    spy = mock.Mock(wraps=SplitHistogram.of)
    monkeypatch.setattr(SplitHistogram, "of", spy)
    subset_histogram = build_histogram(20, weight=1.0)
    assert len(subset_histogram) == 21 and subset_histogram < full_histogram
    assert sum(len(call.args[0]) for call in spy.call_args_list) < binned.size / 4


@pytest.mark.training
def test_balanced_comparison_trains_only_on_merged_examples(
    spark, tmp_path, monkeypatch
):
    records = [
        {"airline": "Late", "arr_delay": 60.0},
        {"airline": "Early", "arr_delay": 0.0},
    ]
    write_table(tmp_path, "flights", make_flight_rows(records * 100))
    monkeypatch.delattr(TrainingSet, "_single_flights")
    result = compare_models_balanced(spark, str(tmp_path)).toPandas()
    assert (result.forest_score.notna() == (result.role == "test")).all()
    test_rows = result[result.role == "test"]
    assert pairwise_auc(test_rows.is_delayed, test_rows.forest_score) == 1
