"""Deterministic sampling, train/test splits and fold assignment, all without shuffling the rows."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lit, shiftright, when

from blocktime.functions.draws import SEED, random_hash, uniform

TRAIN, TEST, UNUSED = "train", "test", "unused"
TEST_FRACTION = 0.2

# Exact sampling examines this many hash bits per pass, until few enough rows remain to sort.
_BITS_PER_PASS = 12
_MAX_SORT_ROWS = 100_000


def is_sampled(fraction: float, key: str = "flight_id", seed: int = SEED) -> Column:
    """Return true with probability ``fraction``. Smaller samples are subsets of larger ones."""
    return lit(True) if fraction >= 1 else uniform("sample", key, seed) < fraction


def sample(
    df: DataFrame, fraction: float, key: str = "flight_id", seed: int = SEED
) -> DataFrame:
    """Sample each row with probability ``fraction``."""
    return df.filter(is_sampled(fraction, key, seed))


def sample_by_percents(
    df: DataFrame, percents: Sequence[int], seed: int = SEED
) -> DataFrame:
    """Take one sample per percentage in a single scan, identified by ``data_percent``."""
    return (
        df.withColumn("_draw", uniform("sample", seed=seed))
        .select(explode(lit(list(percents))).alias("data_percent"), "*")
        .filter(col("_draw") < col("data_percent") / 100)
        .drop("_draw")
    )


def sample_exact(
    df: DataFrame,
    fraction: Fraction,
    key: str = "flight_id",
    seed: int = SEED,
    sortable_rows: int = _MAX_SORT_ROWS,
) -> DataFrame:
    """Sample exactly ``fraction`` of the rows, rounding half to even. ``key`` must be unique.

    Selects the rows with the lowest hashes. To avoid a global sort, the cutoff is found using
    histograms of increasingly long hash prefixes; two passes are enough for 10^12 rows.
    """
    row_hash = random_hash("exact sample", key, seed)
    candidates = df.select(row_hash.alias("ticket"))
    shift = 64
    rows_needed = None
    while True:
        shift = max(shift - _BITS_PER_PASS, 0)
        prefix = shiftright("ticket", shift)
        histogram = sorted(candidates.groupBy(prefix).count().collect())
        if rows_needed is None:
            rows_needed = round(
                fraction * sum(bucket_size for _, bucket_size in histogram)
            )
        if rows_needed == 0:
            return df.limit(0)
        for bucket, bucket_size in histogram:
            if bucket_size >= rows_needed:
                break
            rows_needed -= bucket_size
        candidates = candidates.filter(prefix == bucket)
        if bucket_size <= sortable_rows or shift == 0:
            break
    cutoff_hash = (
        candidates.orderBy("ticket").limit(rows_needed).agg(F.max("ticket")).first()[0]
    )
    return df.filter(row_hash <= cutoff_hash)


def assign_split(test_fraction: float = TEST_FRACTION, seed: int = SEED) -> Column:
    """Assign each flight to the train or test set, consistently across jobs."""
    return when(uniform("split", seed=seed) < test_fraction, TEST).otherwise(TRAIN)


def fold(num_folds: int, seed: int = SEED) -> Column:
    """Return each flight's zero-based cross-validation fold."""
    return floor(uniform("fold", seed=seed) * num_folds).cast("int")
