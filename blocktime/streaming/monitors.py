"""Streaming aggregations in Spark's state store. Each batch upserts only the groups it changed."""

from pyspark.sql import DataFrame, SparkSession

from blocktime.functions import flight
from blocktime.operators import verdicts
from blocktime.operators.cleaning import STRICT
from blocktime.operators.delay_rates import count_delays, with_delay_rate
from blocktime.sources.output import Output
from blocktime.sources.tables import KeyedTable
from blocktime.streaming.runner import read_stream, run_stream


def _upsert_stream(
    agg_df: DataFrame, table: KeyedTable, out: Output, interval: str | None
) -> None:
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # A replayed batch is not written again, but it must still run to advance the state.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, batch_id)

    run_stream(agg_df, write_batch, out, interval)


def stream_delay_by_airline_hour(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update ``delay_by_airline_hour`` as flight records arrive."""
    out = Output(spark, output)
    keys = ["airline", "dep_hour"]
    clean_df = STRICT.clean(read_stream(spark, source, "flights"))
    rates = with_delay_rate(count_delays(clean_df.groupBy(*keys)))
    table = out.keyed_table("delay_by_airline_hour", keys, rates.schema)
    _upsert_stream(rates, table, out, interval)
    return table.read()


def stream_model_confusion(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update each model's monthly confusion matrix and accuracy as predictions arrive."""
    out = Output(spark, output)
    keys = ["model_name", "month_start"]
    predictions = read_stream(spark, source, "model_predictions").withColumns(
        {
            "is_delayed": flight.is_delayed(),
            "month_start": flight.month_start("scored_at"),
        }
    )
    confusion_counts = verdicts.with_accuracy(
        verdicts.count_outcomes(predictions, keys)
    )
    table = out.keyed_table("model_confusion", keys, confusion_counts.schema)
    _upsert_stream(confusion_counts, table, out, interval)
    return table.read()
