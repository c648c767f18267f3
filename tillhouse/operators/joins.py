"""Equi-joins for two cases where a plain join performs poorly: skewed keys, and joining a batch to history.

Both return the same result as a plain join, and both use the same strategy regardless of table size.
"""

from collections.abc import Collection
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from tillhouse.functions.hashing import DEFAULT_SEED
from tillhouse.session import run_concurrently, estimate_input_bytes, get_task_count

_SAMPLED_BYTES_PER_TASK = 2**15
# Below this many occurrences in a sample, a key's frequency cannot be estimated reliably.
_MIN_SAMPLE_OCCURRENCES = 8

# The Bloom filter has 2**22 64-bit words, and only the non-zero words are broadcast. Its false positive rate
# is negligible up to a million keys, about 1% at 20 million, and about 33% at 100 million.
_SIEVE_ADDRESS_BITS = 22
_BLOOM_BITS_PER_KEY = 4


def skew_join(
    rows: DataFrame, other: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Compute `rows.join(other, key, how)` for an inner or any left join, salting hot keys across all tasks.

    Spark only splits a skewed join automatically when both sides come directly from a shuffle, which an
    aggregated side does not. For an inner join, skew is handled on both sides.
    """
    sampling_jobs = [
        partial(hot_keys, side, key)
        for side in ([rows, other] if how == "inner" else [rows])
    ]
    return salted_join(
        rows, other, key, how, *run_concurrently(rows.sparkSession, sampling_jobs)
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join like `skew_join` against a `lookup` table with unique keys, so only `rows` needs to be sampled."""
    return salted_join(rows, lookup, key, how, hot_keys(rows, key))


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    key: str,
    how: str,
    hot_hashes: Collection[int],
    other_hot_hashes: Collection[int] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Join like `skew_join` using precomputed `hot_keys`: salt their rows and replicate the matching rows per salt.

    Spark sizes join partitions by input size. Set `num_partitions` if the output is much larger than the input.
    """
    salt_cols = []
    if hot_hashes:
        rows, other = _salt_join_sides(
            rows, other, xxhash64(key).isin(*hot_hashes), "salt"
        )
        salt_cols.append("salt")
    if other_hot_hashes:
        other, rows = _salt_join_sides(
            other, rows, xxhash64(key).isin(*other_hot_hashes), "other_salt"
        )
        salt_cols.append("other_salt")
    if num_partitions:
        rows, other = (
            side.repartition(num_partitions, key, *salt_cols).hint("merge")
            for side in (rows, other)
        )
    return rows.join(other, [key, *salt_cols], how).drop(*salt_cols)


def hot_keys(rows: DataFrame, key: str) -> list[int]:
    """Return the hashes of keys that exceed one task's share of a sample. There are always fewer than tasks."""
    num_tasks = get_task_count(rows.sparkSession)
    fraction = min(
        1.0, num_tasks * _SAMPLED_BYTES_PER_TASK / max(1, estimate_input_bytes(rows))
    )
    sample = (
        rows.select(key)
        .sample(fraction=fraction, seed=DEFAULT_SEED)
        .select(xxhash64(key).alias("hash"))
    )
    counts = dict(
        sample.rollup("hash")
        .count()
        .orderBy(desc("count"), "hash")
        .limit(num_tasks)
        .collect()
    )
    sample_size = counts.pop(None, 0)
    return [
        key_hash
        for key_hash, n in counts.items()
        if n * num_tasks > sample_size and n >= _MIN_SAMPLE_OCCURRENCES
    ]


def semi_join_batch(history: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the `history` rows whose key is in `batch`. History is scanned once, and Spark handles its skew."""
    return bloom_filter_matches(history, batch, key).join(
        batch.select(key), key, "left_semi"
    )


def anti_join_batch(history: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the `history` rows whose key is not in `batch`.

    History is scanned twice, but only the rows that match the Bloom filter are shuffled.
    """
    false_positives = bloom_filter_matches(history, batch, key).join(
        batch.select(key), key, "left_anti"
    )
    return bloom_filter_misses(history, batch, key).unionByName(false_positives)


def bloom_filter_matches(history: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the `history` rows whose key may be in `batch`, with possible false positives but no false negatives.

    A Bloom filter of bounded size drops rows during the scan, so a subsequent join shuffles little more
    than the batch. Spark only injects a runtime Bloom filter automatically for a filtered batch of at most 10 MB.
    """
    return _join_bloom_filter(history, batch, key, "left_semi")


def bloom_filter_misses(history: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the `history` rows that `bloom_filter_matches` drops. Their keys are definitely not in `batch`."""
    return _join_bloom_filter(history, batch, key, "left_anti")


def _join_bloom_filter(
    history: DataFrame, batch: DataFrame, key: str, how: str
) -> DataFrame:
    hash_sql = f"xxhash64(`{key}`)"
    word_index = expr(f"{hash_sql} >>> {64 - _SIEVE_ADDRESS_BITS}")
    bit_masks = (
        expr(f"shiftleft(1L, int({hash_sql} >> {6 * i} & 63))")
        for i in range(_BLOOM_BITS_PER_KEY)
    )
    key_mask = reduce(Column.bitwiseOR, bit_masks)
    bloom_filter = batch.groupBy(word_index.alias("sieve_word")).agg(
        bit_or(key_mask).alias("sieve_bits")
    )
    may_match = (word_index == col("sieve_word")) & (
        key_mask.bitwiseAND(bitwise_not("sieve_bits")) == 0
    )
    return history.join(broadcast(bloom_filter), may_match, how)


def _salt_join_sides(
    skewed: DataFrame, other: DataFrame, is_hot: Column, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys in `skewed` and replicate the matching rows of `other` for every salt value.

    The row hash spreads a key confined to one partition, and the partition id spreads identical rows from
    different partitions. A retried task assigns the same salts.
    """
    num_salts = get_task_count(skewed.sparkSession)
    atomic_cols = [
        f"`{field.name}`"
        for field in skewed.schema
        if isinstance(field.dataType, AtomicType)
    ]
    row_hash = F.hash(lit(salt_col), *atomic_cols).cast("bigint")
    row_salt = when(
        is_hot, pmod(row_hash + spark_partition_id(), num_salts).cast("int")
    ).otherwise(0)
    exploded_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    return skewed.withColumn(salt_col, row_salt), other.withColumn(
        salt_col, exploded_salts
    )
