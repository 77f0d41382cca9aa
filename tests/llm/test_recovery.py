"""Check that job results do not depend on executor-local state."""

import pytest

from blocktime.llm import corpus, jobs


def simulate_executor_loss(spark) -> None:
    """Discard all shuffle output and cached blocks to simulate losing every executor."""
    jsc = spark.sparkContext._jsc
    env = jsc.sc().env()
    env.mapOutputTracker().removeOutputsOnExecutor(env.executorId())
    for rdd in jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


@pytest.mark.parametrize(
    "job",
    [
        jobs.near_duplicates,
        jobs.personal_data_spans,
        jobs.repeated_passages,
        jobs.token_length_histogram,
        jobs.packed_sequences,
    ],
)
def test_job_returns_same_rows_after_executor_loss(
    spark, small_source, monkeypatch, job
):
    expected = sorted(job(spark, small_source).collect())
    original_materialize = corpus.materialize

    def materialize_with_executor_loss(df):
        materialized_df = original_materialize(df)
        simulate_executor_loss(spark)
        return materialized_df

    monkeypatch.setattr(corpus, "materialize", materialize_with_executor_loss)
    result = job(spark, small_source)
    assert sorted(result.collect()) == expected
    # Force the final shuffle stages to be recomputed.
    simulate_executor_loss(spark)
    assert sorted(result.collect()) == expected
