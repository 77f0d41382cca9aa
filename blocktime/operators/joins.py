"""Size-aware broadcast joins, and salted joins for skewed keys."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from blocktime.functions.draws import SEED
from blocktime.session import BROADCAST_BYTES, HOT_KEY_ROWS, get_shuffle_partitions

# 8 bytes for the field's slot in a row, plus 8 bytes of hash table overhead.
BYTES_PER_FIELD = 16

# Any key outside the MAX_HOT_KEYS most frequent accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1000
SAMPLES_PER_HOT_KEY = 100
SALTS_PER_PARTITION = 4


def fits_broadcast(spark: SparkSession, size_in_bytes: int) -> bool:
    """Return whether a table of this measured size is within the broadcast threshold."""
    return size_in_bytes <= BROADCAST_BYTES.of(spark)


def _row_size_sql(df: DataFrame) -> str:
    size_exprs = [f"{BYTES_PER_FIELD * len(df.columns)}L"]
    for name, dtype in df.dtypes:
        if dtype == "string":
            size_exprs.append(f"zeroifnull(octet_length({name}))")
        elif dtype.startswith(("array", "map", "struct")):
            size_exprs.append(f"zeroifnull(octet_length(to_json({name})))")
    return " + ".join(size_exprs)


def total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the broadcast size of ``df`` in bytes."""
    return expr(f"zeroifnull(sum({_row_size_sql(df)}))")


def select_broadcast_entries(
    entries: DataFrame, usage_col: str, more_fields: int
) -> tuple[DataFrame, bool]:
    """Return the materialized entries that fit in a broadcast, and whether all of them fit.

    Each entry is sized with ``more_fields`` additional fields. If not all fit, keep those whose
    fraction of the ``usage_col`` total is at least their fraction of the broadcast threshold.
    """
    spark = entries.sparkSession
    row_size = expr(_row_size_sql(entries)) + more_fields * BYTES_PER_FIELD
    total_size, total_usage = entries.agg(F.sum(row_size), F.sum(usage_col)).first()
    if fits_broadcast(spark, total_size or 0) or not total_usage:
        return entries, True
    return (
        entries.filter(
            col(usage_col) / total_usage * BROADCAST_BYTES.of(spark) >= row_size
        ),
        False,
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Measure a materialized DataFrame and add a broadcast hint if it is within the threshold."""
    size_in_bytes = df.agg(total_bytes(df)).first()[0]
    return broadcast(df) if fits_broadcast(df.sparkSession, size_in_bytes) else df


def _find_hot_key_hashes(facts: DataFrame, keys: Sequence[str]) -> list[int]:
    """Find hot key hashes by sampling. A missed key affects performance, not correctness."""
    fraction = min(1.0, SAMPLES_PER_HOT_KEY / HOT_KEY_ROWS.of(facts.sparkSession))
    key_counts = (
        facts.select(*keys).sample(fraction, SEED).groupBy(xxhash64(*keys)).count()
    )
    hot_keys = key_counts.filter(col("count") >= SAMPLES_PER_HOT_KEY).orderBy(
        desc("count")
    )
    return [row[0] for row in hot_keys.take(MAX_HOT_KEYS)]


def is_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a non-null flag for whether a row's key is a hot key in the materialized ``df``."""
    return xxhash64(*keys).isin(_find_hot_key_hashes(df, keys))


def salted_join(facts: DataFrame, entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join ``facts`` with ``entries``, which has one row per key; both may be of any size.

    Rows with a hot key are salted across all shuffle partitions, and the matching entry is
    replicated for each salt. Other keys are not replicated. The salt is a hash of the whole row,
    which should include an id, so it is deterministic across task retries.
    """
    hot_hashes = _find_hot_key_hashes(facts, keys)
    if not hot_hashes:
        return facts.join(entries, list(keys), "left")
    max_salts = SALTS_PER_PARTITION * get_shuffle_partitions(facts.sparkSession)
    num_salts = when(xxhash64(*keys).isin(hot_hashes), max_salts).otherwise(1)
    salted_facts = facts.withColumn("_salt", pmod(F.hash(*facts.columns), num_salts))
    replicated_entries = entries.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_facts.join(replicated_entries, [*keys, "_salt"], "left").drop("_salt")


@dataclass(frozen=True)
class LookupTable:
    """A stored or materialized table with one row per key and a measured size."""

    entries: DataFrame
    keys: Sequence[str]
    size_in_bytes: int

    @classmethod
    def measure(cls, entries: DataFrame, keys: Sequence[str]) -> Self:
        return cls(entries, keys, entries.agg(total_bytes(entries)).first()[0])

    @property
    def is_small(self) -> bool:
        """Whether ``attach`` uses a broadcast join, which avoids shuffling the fact table."""
        return fits_broadcast(self.entries.sparkSession, self.size_in_bytes)

    def attach(self, facts: DataFrame) -> DataFrame:
        """Left-join the lookup columns onto ``facts``; unmatched rows get nulls."""
        if self.is_small:
            return facts.join(broadcast(self.entries), list(self.keys), "left")
        return salted_join(facts, self.entries, self.keys)


def build_key_filter(
    keys_df: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Build a function that filters a large stored table to the keys present in ``keys_df``.

    The min/max key range is pushed down to the scan, so files outside it are skipped. A small key
    set is broadcast, so the semi join also avoids shuffling the table.
    """
    keys_df = keys_df.select(*keys)
    # Collect the bounds as strings, since not every date round-trips through Python.
    bound_exprs = [
        array(F.min(key), F.max(key)).cast("array<string>").alias(key) for key in keys
    ]
    key_stats = keys_df.agg(total_bytes(keys_df).alias("_bytes"), *bound_exprs).first()
    range_filters = [
        col(key).between(*[lit(bound).cast(dtype) for bound in key_stats[key]])
        for key, dtype in keys_df.dtypes
    ]
    distinct_keys = keys_df.distinct()
    if fits_broadcast(keys_df.sparkSession, key_stats["_bytes"]):
        distinct_keys = broadcast(distinct_keys)
    return lambda df: df.filter(reduce(and_, range_filters)).join(
        distinct_keys, list(keys), "semi"
    )
