"""Surrogate keys and deterministic pseudorandom values derived by hashing column values.

Unlike `rand`, hash-based values are independent of input order and partitioning, and are stable
across task retries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, lit, md5, pmod, xxhash64

DEFAULT_SEED = 42


def surrogate_key(*columns: str) -> Column:
    """Return the MD5 hex digest of the columns cast to strings and joined by '-', treating nulls as empty strings."""
    parts = [coalesce(col(column).cast("string"), lit("")) for column in columns]
    return md5(concat_ws("-", *parts))


def hash_to_bucket(num_buckets: Column | int, seed: int, *keys: Column | str) -> Column:
    """Hash `seed` and `keys` to a uniformly distributed integer in [0, `num_buckets`)."""
    return pmod(xxhash64(lit(seed), *keys), lit(num_buckets))


def hash_to_fraction(seed: int, *keys: Column | str) -> Column:
    """Hash `seed` and `keys` to a uniformly distributed double in [0, 1)."""
    num_buckets = 2**53
    return hash_to_bucket(num_buckets, seed, *keys) / lit(num_buckets)
