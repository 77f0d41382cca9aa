"""Tests for pairwise model comparison. All logged scores are synthetic."""

from datetime import datetime
from math import inf, nan, sqrt

import pytest

from blocktime.operators import comparison
from blocktime.plans.evaluation import paired_model_comparison
from blocktime.session import BROADCAST_BYTES, HOT_KEY_ROWS
from tests.helpers import measured_work, get_query_plan, write_table


def make_two_model_predictions(spark, num_rows: int, flight_id_expr: str = "id DIV 2"):
    """Build a labelled prediction log for two models with strictly increasing margins."""
    return spark.range(num_rows, numPartitions=4).selectExpr(
        f"{flight_id_expr} AS flight_id",
        "IF(id % 2 = 0, 'a', 'b') AS model_name",
        "TIMESTAMP_NTZ '2024-01-01' AS scored_at",
        "id AS prediction_id",
        "double(id) AS margin",
        "int(id DIV 2 % 3 = 0) AS is_delayed",
    )


def test_pairing_shuffles_predictions_once(spark):
    with measured_work(spark) as metrics:
        assert (
            len(
                comparison.find_shared_flights(
                    make_two_model_predictions(spark, 2000)
                ).collect()
            )
            == 1000
        )
    # Hot key detection adds a few sampled rows to the shuffle.
    assert 2000 <= metrics.rows_shuffled < 2020


@pytest.mark.parametrize("flight_id", ["7L", "bigint(NULL)"])
def test_hot_key_is_pre_aggregated_before_shuffle(spark, configure, flight_id):
    configure(HOT_KEY_ROWS.name, 1000)
    predictions = make_two_model_predictions(
        spark, 20_000, f"IF(id < 100, 100 + id DIV 2, {flight_id})"
    )
    with measured_work(spark) as metrics:
        margins = (
            comparison.find_shared_flights(predictions)
            .select("margin_a", "margin_b")
            .collect()
        )
    assert sorted(margins) == [(n, n + 1) for n in [*range(0, 100, 2), 19_998]]
    assert 0 < metrics.rows_shuffled < 200


def test_joins_too_large_to_broadcast_run_once(spark, configure):
    configure(BROADCAST_BYTES.name, 1000)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    with measured_work(spark) as metrics:
        comparison.compare_auc(
            comparison.find_shared_flights(make_two_model_predictions(spark, 2000))
        ).collect()
    # Five shuffles: one to pair the scores, two for the curves, and one for each of the two joins.
    assert 0 < metrics.rows_shuffled < 5 * 2000 + 100


@pytest.mark.parametrize(("room", "broadcast"), [(100_000, False), (150_000, True)])
def test_placement_values_are_broadcast_only_if_both_sides_fit(
    spark, configure, room, broadcast
):
    configure(BROADCAST_BYTES.name, room)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    auc_df = comparison.compare_auc(
        comparison.find_shared_flights(make_two_model_predictions(spark, 2000))
    )
    assert ("BroadcastHashJoin" in get_query_plan(auc_df)) == broadcast


@pytest.mark.parametrize("broadcast_bytes", [0, BROADCAST_BYTES.default])
def test_null_keys_duplicates_and_edge_case_margins(
    spark, configure, tmp_path, broadcast_bytes
):
    configure(BROADCAST_BYTES.name, broadcast_bytes)
    delays = {None: 60.0, 1: nan, 2: None, 3: 0.0}
    scores = [
        ("a", 1, -5.0),
        (None, 1, 0.1),
        (None, 1, 0.2),
        (None, 2, 0.3),
        ("c", 3, 1.0),
    ]
    scores += zip("aaaa", delays, [inf, 0.8, 0.2, -inf])
    scores += zip("bbbb", delays, [0.9, -0.0, 0.0, -1.0])
    scores += [("a", 2, nan), ("b", 2, None)]
    rows = [
        {
            "prediction_id": n,
            "model_name": model,
            "flight_id": flight_id,
            "margin": margin,
        }
        | {"scored_at": datetime(2024, 1, 1), "arr_delay": delays[flight_id]}
        for n, (model, flight_id, margin) in enumerate(scores)
    ]
    null_timestamp_row = rows[0] | {"prediction_id": 99, "scored_at": None}
    write_table(tmp_path, "model_predictions", [*rows, *rows, null_timestamp_row])
    result = paired_model_comparison(spark, str(tmp_path)).orderBy(
        *comparison.MODEL_PAIR_COLUMNS
    )
    assert result.collect() == [
        (None, "a", 1, 1, None, None, None),
        (None, "b", 1, 1, None, None, None),
        ("a", "b", 2, 2, 1.0, 0.875, sqrt(1 / 32)),
        ("a", "c", 0, 1, None, None, None),
        ("b", "c", 0, 1, None, None, None),
    ]
