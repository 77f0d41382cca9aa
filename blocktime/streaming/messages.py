"""Streaming jobs for correction messages, which may be duplicated or arrive out of order.

Messages are deduplicated against the ids stored by earlier batches rather than with a streaming
``dropDuplicates``. That would keep every id in executor state indefinitely, since duplicates can
arrive arbitrarily late, and would shuffle all duplicates of a message to one task.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktime.operators.cleaning import STRICT
from blocktime.operators.corrections import (
    FLIGHT_KEY,
    MESSAGE_KEY,
    IncrementalDelayRates,
    deduplicate_messages,
    get_latest_messages,
)
from blocktime.schema import RECORD_COLUMNS
from blocktime.session import cached, run_concurrently
from blocktime.sources.output import Output
from blocktime.streaming.runner import read_stream, run_stream

MESSAGE_ID_COLUMNS = [*MESSAGE_KEY, *FLIGHT_KEY]
CLEAN_COLUMNS = ("update_id", *[name for name in STRICT.columns if name != "route"])
DAILY_RATES_SCHEMA = "origin string, fl_date date, total_flights bigint, delayed_flights bigint, delay_rate double"


def stream_clean_flights(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Validate and label messages as they arrive, writing each exactly once.

    Appends valid messages to ``clean_messages``, and invalid ones to ``rejected_messages`` along
    with the rules they violate.
    """
    out = Output(spark, output)
    messages = read_stream(spark, source, "flight_updates")
    seen_ids = out.keyed_table(
        "message_ids", MESSAGE_KEY, messages.select(MESSAGE_ID_COLUMNS).schema
    )
    clean_table = out.table(
        "clean_messages", STRICT.clean(messages, CLEAN_COLUMNS).schema
    )
    rejected_table = out.table("rejected_messages", STRICT.rejected(messages).schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(deduplicate_messages(batch_df, seen_ids, batch_id)) as new_messages:
            writes = [
                partial(
                    clean_table.append,
                    STRICT.clean(new_messages, CLEAN_COLUMNS),
                    batch_id,
                ),
                partial(rejected_table.append, STRICT.rejected(new_messages), batch_id),
                partial(
                    seen_ids.upsert, new_messages.select(MESSAGE_ID_COLUMNS), batch_id
                ),
            ]
            run_concurrently(spark, writes)

    run_stream(messages, write_batch, out, interval)
    return clean_table.read()


def stream_latest_flights(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert each flight's latest version and its version count into ``latest_flights``."""
    out = Output(spark, output)
    messages = read_stream(spark, source, "flight_updates").selectExpr(
        "*", "0L AS versions"
    )
    seen_ids = out.keyed_table(
        "message_ids", MESSAGE_KEY, messages.select(MESSAGE_ID_COLUMNS).schema
    )
    latest_table = out.keyed_table("latest_flights", FLIGHT_KEY, messages.schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Duplicates cannot change which message is the latest, so only the ids are deduplicated.
        seen_ids.upsert(
            deduplicate_messages(
                batch_df.select(MESSAGE_ID_COLUMNS), seen_ids, batch_id
            ),
            batch_id,
        )
        new_versions = seen_ids.added(batch_id).selectExpr(
            *FLIGHT_KEY, "1L AS versions"
        )
        existing_df = latest_table.look_up(batch_df, batch_id - 1)
        combined_df = batch_df.unionByName(existing_df).unionByName(
            new_versions, allowMissingColumns=True
        )
        latest_table.upsert(
            get_latest_messages(combined_df, F.sum("versions").alias("versions")),
            batch_id,
        )

    run_stream(messages, write_batch, out, interval)
    return latest_table.read().select(
        "flight_id", "update_id", "versions", *RECORD_COLUMNS
    )


def stream_origin_daily_delays(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update daily delay rates per origin, retracting superseded records."""
    out = Output(spark, output)
    rates = IncrementalDelayRates(
        out.keyed_table("applied_messages", FLIGHT_KEY),
        out.keyed_table(
            "origin_daily_delays", ["origin", "fl_date"], DAILY_RATES_SCHEMA
        ),
    )
    run_stream(read_stream(spark, source, "flight_updates"), rates.apply, out, interval)
    return rates.read()
