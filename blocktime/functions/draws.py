"""Deterministic pseudorandom numbers derived from a hash of the row key.

``DataFrame.sample`` and ``randomSplit`` depend on the partitioning, so their results can also
change when a lost task is recomputed. A hash of the key is stable. The hash is salted per use case,
which keeps a flight's split, fold and sampling assignments independent of each other.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64

SEED = 42


def random_hash(salt: str, key: str = "flight_id", seed: int = SEED) -> Column:
    """Hash the key to a uniformly distributed 64-bit integer.

    The key is hashed last, and hashing a single 64-bit value is a permutation, so distinct integer
    keys never collide.
    """
    return xxhash64(lit(f"{salt}:{seed}"), xxhash64(col(key).cast("bigint")))


def uniform(salt: str, key: str = "flight_id", seed: int = SEED) -> Column:
    """Hash the key to a uniformly distributed double in [0, 1)."""
    return shiftrightunsigned(random_hash(salt, key, seed), 11) / float(2**53)
