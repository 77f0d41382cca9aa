import math

import numpy as np
import pandas as pd
import pytest

from blocktime.llm import jobs, neighbours
from blocktime.llm.neighbours import build_index
from tests.llm import brute_force

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def recall(result_df, vectors: dict, k: int) -> float:
    """Verify ranks and distances, then return recall@k against brute-force search."""
    hits = []
    for query_id, rows in result_df.toPandas().sort_values("rank").groupby("query_id"):
        exact_ranking = brute_force.nearest(vectors, query_id, len(vectors))
        retrieved = [entry for entry in exact_ranking if entry[1] in set(rows.vec_id)]
        assert list(rows["rank"]) == list(range(1, k + 1))
        assert list(rows.vec_id) == [vec_id for _, vec_id in retrieved]
        assert list(rows.score) == pytest.approx(
            [distance for distance, _ in retrieved], rel=1e-12
        )
        hits += [entry in retrieved for entry in exact_ranking[:k]]
    return float(np.mean(hits))


def test_job_meets_target_recall(spark, medium_source):
    embeddings_pdf = pd.read_parquet(f"{medium_source}/embeddings.parquet")
    result_df = jobs.nearest_neighbours(spark, medium_source)
    assert {row.query_id for row in result_df.collect()} == set(
        embeddings_pdf.vec_id[embeddings_pdf.vec_id % 100 == 0]
    )
    assert (
        recall(
            result_df, dict(zip(embeddings_pdf.vec_id, embeddings_pdf.embedding)), 10
        )
        >= 0.95
    )


def test_recall_with_clustered_and_duplicate_vectors_across_blocks(spark, monkeypatch):
    rng = np.random.default_rng(0)
    points = 50 + 5 * rng.normal(size=(6, 21))[rng.integers(6, size=900)]
    points += rng.normal(size=points.shape) * rng.uniform(0.1, 2, (900, 1))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    df = spark.createDataFrame(vectors.items(), EMBEDDINGS_SCHEMA)
    monkeypatch.setattr(neighbours, "VALUES_PER_BLOCK", 21 * 100)
    result_df = build_index(df, sample_size=50).search(df.where("vec_id % 4 = 0"), k=5)
    assert result_df.count() == 225 * 5
    assert recall(result_df, vectors, 5) >= 0.98


def test_distance_estimates_are_unbiased_with_calibrated_errors(spark):
    points = np.random.default_rng(1).normal(size=(2000, 100))
    index = build_index(
        spark.createDataFrame(enumerate(points[50:].tolist()), EMBEDDINGS_SCHEMA)
    )
    shard = index.rows.toArrow().sort_by("vec_id")
    assert {len(code) for code in shard["code"].to_pylist()} == {13}
    z_scores = [
        (estimate - np.square(points[50:] - query).sum(axis=1)) / error
        for query, (estimate, error) in zip(
            points, index.quantizer.estimates(points[:50], shard)
        )
    ]
    assert abs(np.mean(z_scores)) < 0.05 and 0.9 < np.std(z_scores) < 1.05


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [0.0, 1.0]),
        (2, [0.0, 1.0]),
        (2, [-5.0, 1.0]),
        (3, [0.0, -1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0] * 3,
    ]
    df = spark.createDataFrame(
        [*valid_rows, *enumerate(invalid_vectors, 4), (None, [1.0, 1.0])],
        EMBEDDINGS_SCHEMA,
    )
    df = df.selectExpr("*", "1 AS code", "2 AS shard", "3 AS score")
    assert sorted(build_index(df).search(df).collect()) == [
        (1, 1, 2, math.sqrt(2)),
        (1, 2, 3, math.sqrt(2)),
        (2, 1, 1, math.sqrt(2)),
        (2, 2, 3, 2),
        (3, 1, 1, math.sqrt(2)),
        (3, 2, 2, 2),
    ]


@pytest.mark.parametrize("vectors", [[], [(1, [2.0])]])
def test_search_returns_no_rows_with_fewer_than_two_vectors(spark, vectors):
    df = spark.createDataFrame(vectors, EMBEDDINGS_SCHEMA)
    assert build_index(df).search(df).collect() == []
