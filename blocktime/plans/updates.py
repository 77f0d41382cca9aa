"""Incremental table updates from corrections and late-arriving flights.

Both jobs initialize their tables from ``flights`` on the first run. Later runs with the same output
directory apply only new messages, so the jobs are idempotent and resumable.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from blocktime.operators import corrections
from blocktime.operators.corrections import FLIGHT_KEY, IncrementalDelayRates
from blocktime.schema import RECORD_COLUMNS
from blocktime.sources.datasets import read_flights, read_updates
from blocktime.sources.output import Output


def merge_flight_updates(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert each flight's latest message into the ``merged_flights`` table."""
    table = Output(spark, output).keyed_table("merged_flights", FLIGHT_KEY)
    if not table.exists():
        initial_messages = corrections.to_initial_messages(read_flights(spark, source))
        table.replace(initial_messages.withColumn("outcome", lit("kept")))
    corrections.upsert_messages(table, read_updates(spark, source))
    return table.read().select("flight_id", "outcome", "update_id", *RECORD_COLUMNS)


def refresh_monthly_delay_rates(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Incrementally update ``monthly_delay_rates`` and compare it with the initial rates."""
    out = Output(spark, output)
    keys = ["airline", "month_start"]
    summary = out.keyed_table("monthly_delay_rates", keys)
    rates = IncrementalDelayRates(
        out.keyed_table("applied_messages", FLIGHT_KEY), summary
    )
    flights = read_flights(spark, source)
    rates.start_from(flights)
    initial_rates = out.table("first_reported_rates")
    if not initial_rates.exists():
        initial_rates.replace(rates.read())
    rates.catch_up()
    rates.apply(read_updates(spark, source), summary.next_version(), flights)

    before = initial_rates.read().selectExpr(
        *keys, "total_flights AS flights_before", "delayed_flights AS delayed_before"
    )
    after = rates.read().selectExpr(
        *keys,
        "total_flights AS flights_after",
        "delayed_flights AS delayed_after",
        "delay_rate"
    )
    count_columns = [
        "flights_before",
        "delayed_before",
        "flights_after",
        "delayed_after",
    ]
    return before.join(after, keys, "full").fillna(0, count_columns)
