"""Tests for scoring the flights in an experiment. All flight data is synthetic."""

import pytest

from blocktime.models.experiments import ExperimentConfig, Experiment
from blocktime.models.learners import linear_svc, random_forest
from blocktime.operators.cleaning import LENIENT
from blocktime.operators.features import ONE_HOT, FeatureEncoder
from blocktime.operators.joins import total_bytes, select_broadcast_entries
from blocktime.session import BROADCAST_BYTES
from tests.helpers import make_flights_df


@pytest.mark.parametrize("room", [2**20, 1000])
def test_only_distinct_test_flights_are_encoded(
    spark, out, configure, monkeypatch, room
):
    common = [
        {"airline": "Late", "arr_delay": 60.0},
        {"airline": "Early", "arr_delay": 0.0},
    ] * 200
    rare = [{"airline": "Late", "distance": 600.0 + n} for n in range(50)]
    unseen = [{"airline": f"Once {n}"} for n in range(30)]
    raw_df = make_flights_df(spark, common + rare + unseen)
    experiment = Experiment(raw_df, ExperimentConfig(ONE_HOT, LENIENT), out)
    learners = {"chance": random_forest(3, 2), "margin": linear_svc(iterations=2)}
    models = {name: experiment.train(learner) for name, learner in learners.items()}
    reference_df = experiment.flights
    for name, model in models.items():
        reference_df = model.score(reference_df, name)
    score_exprs = [f"IF(role = 'test', {name}, NULL)" for name in models]
    expected = reference_df.selectExpr(
        "flight_id", "role", "is_delayed", *score_exprs
    ).collect()
    original_transform = FeatureEncoder.transform
    encoded_counts = []

    def spy_transform(encoder: FeatureEncoder, df):
        encoded_counts.append(df.count())
        return original_transform(encoder, df)

    monkeypatch.setattr(FeatureEncoder, "transform", spy_transform)
    configure(BROADCAST_BYTES.name, room)
    assert sorted(experiment.all_flights(**models).collect()) == sorted(expected)
    assert (
        sum(encoded_counts)
        == experiment.examples("test").select(ONE_HOT.columns).distinct().count()
    )
    assert len(encoded_counts) == (2 if room == 1000 else 1) and all(encoded_counts)


def test_broadcast_selects_most_frequent_entries_within_size_limit(spark, configure):
    entries_df = spark.range(100).selectExpr("id", "IF(id < 3, 1000, 1) AS uses")
    configure(BROADCAST_BYTES.name, 200)
    broadcast_df, is_complete = select_broadcast_entries(
        entries_df, "uses", more_fields=1
    )
    assert (
        sorted(row.id for row in broadcast_df.collect()) == [0, 1, 2]
        and not is_complete
    )
    assert broadcast_df.agg(total_bytes(broadcast_df)).first()[0] <= 200
