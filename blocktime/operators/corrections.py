"""Apply correction messages to stored flights and the aggregates derived from them.

Processing is incremental and scales with the messages rather than the stored history: only the
affected flights are looked up, and only changed rows are written.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, max_by, struct

from blocktime.operators.cleaning import STRICT
from blocktime.operators.delay_rates import sum_counts, with_delay_rate
from blocktime.operators.joins import build_key_filter
from blocktime.schema import RECORD_COLUMNS, UPDATES
from blocktime.session import cached
from blocktime.sources.literals import conform_to_schema
from blocktime.sources.tables import KeyedTable

FLIGHT_KEY = ["flight_id"]
MESSAGE_KEY = ["update_id"]
VERSION_COLUMNS = ["issued_at", "update_id"]


def deduplicate_messages(
    messages_df: DataFrame, seen_table: KeyedTable, version: int
) -> DataFrame:
    """Deduplicate messages by ``update_id`` and drop those already seen before ``version``."""
    redelivered_df = seen_table.look_up(messages_df, version - 1)
    return messages_df.dropDuplicates(MESSAGE_KEY).join(
        redelivered_df, MESSAGE_KEY, "left_anti"
    )


def get_latest_messages(messages_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest message for each flight by ``issued_at``, breaking ties by ``update_id``.

    Uses an aggregation rather than a window, so a flight with very many messages is reduced
    map-side before the shuffle.
    """
    message = struct(*VERSION_COLUMNS, *RECORD_COLUMNS)
    return (
        messages_df.groupBy(*FLIGHT_KEY)
        .agg(*extra_aggs, max_by(message, struct(*VERSION_COLUMNS)).alias("latest"))
        .select("*", "latest.*")
        .drop("latest")
    )


def to_initial_messages(flights_df: DataFrame) -> DataFrame:
    """Convert original flight records to messages that are treated as older than any correction."""
    return conform_to_schema(flights_df, UPDATES)


def find_revisions(messages_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the latest messages that add or supersede a stored row, with the ``previous`` row if any."""
    previous_df = stored_df.select(
        *FLIGHT_KEY, struct(*stored_df.columns).alias("previous")
    )
    is_newer = "(issued_at, update_id) > (previous.issued_at, previous.update_id)"
    return (
        get_latest_messages(messages_df)
        .join(previous_df, FLIGHT_KEY, "left")
        .filter(f"previous.update_id IS NULL OR {is_newer}")
    )


def upsert_messages(table: KeyedTable, messages_df: DataFrame) -> None:
    """Upsert messages into stored flights, setting ``outcome`` to 'inserted' or 'updated'."""
    stored_df = table.look_up(messages_df)
    outcome = expr("IF(previous.outcome IN ('kept', 'updated'), 'updated', 'inserted')")
    changes_df = find_revisions(messages_df, stored_df).withColumn("outcome", outcome)
    table.upsert(changes_df.select(*stored_df.columns), table.next_version())


class IncrementalDelayRates:
    """Incrementally maintained delay rates of clean flights, grouped by the keys of ``rates``.

    ``ledger`` stores the applied message for each corrected flight and the record it replaced. Each
    version is written to the ledger first, and the count deltas are derived from that write.
    A failure between the two writes can therefore be recovered by replaying the version or calling
    ``catch_up``.
    """

    def __init__(self, ledger: KeyedTable, rates: KeyedTable):
        self.ledger = ledger
        self.rates = rates

    def start_from(self, flights_df: DataFrame) -> None:
        """Initialize the rates table from the original flight records, unless it already exists."""
        if not self.rates.exists():
            self.rates.replace(
                with_delay_rate(self._count(flights_df.withColumn("sign", lit(1))))
            )

    def apply(
        self, messages_df: DataFrame, version: int, flights_df: DataFrame | None = None
    ) -> None:
        """Apply messages as ``version``. ``flights_df`` is the data passed to ``start_from``, if any."""
        applied_df = (
            self.ledger.look_up(messages_df)
            if self.ledger.exists()
            else messages_df.limit(0)
        )
        stored_df = applied_df.select(*UPDATES.names)
        if flights_df is not None:
            affected_df = build_key_filter(messages_df, FLIGHT_KEY)(flights_df)
            uncorrected_df = affected_df.join(stored_df, FLIGHT_KEY, "left_anti")
            stored_df = stored_df.unionByName(to_initial_messages(uncorrected_df))
        self.ledger.upsert(find_revisions(messages_df, stored_df), version)
        self._adjust_rates(version)

    def catch_up(self) -> None:
        """Apply the latest ledger version to the rates table if it has not been applied yet."""
        if self.ledger.exists():
            self._adjust_rates(self.ledger.next_version() - 1)

    def read(self) -> DataFrame:
        """Return the delay rates of groups with at least one flight."""
        return self.rates.read().filter("total_flights > 0")

    def _adjust_rates(self, version: int) -> None:
        if self.rates.has(version):
            return
        revisions_df = self.ledger.added(version)
        signed_df = revisions_df.select(*RECORD_COLUMNS, lit(1).alias("sign")).union(
            revisions_df.select(
                *[f"previous.{name}" for name in RECORD_COLUMNS], lit(-1)
            )
        )
        group_keys = self.rates.keys
        with cached(self._count(signed_df)) as deltas_df:
            counts_df = deltas_df
            if self.rates.exists():
                counts_df = deltas_df.unionByName(
                    self.rates.look_up(deltas_df).select(*deltas_df.columns)
                )
            self.rates.upsert(
                with_delay_rate(sum_counts(counts_df.groupBy(*group_keys))), version
            )

    def _count(self, signed_df: DataFrame) -> DataFrame:
        group_keys = self.rates.keys
        return (
            STRICT.clean(signed_df, [*group_keys, "is_delayed", "sign"])
            .groupBy(*group_keys)
            .agg(
                expr("sum(sign) AS total_flights"),
                expr("sum(sign * is_delayed) AS delayed_flights"),
            )
        )
