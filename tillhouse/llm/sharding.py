"""Uniform random shuffle into shards of exact sizes. Rows are processed with built-in DataFrame functions only.

See Gustedt, "Randomized Permutations in a Coarse Grained Parallel Environment" (2003). Under a uniform
permutation, the row counts sent from each partition to each shard are hypergeometric. Sampling that
matrix first leaves only local work on either side of the exchange and avoids a global sort.

The first local permutation is computed on keys only. It gives each partition the lower bound of every shard's
quota, so full rows are routed as they are read and cross the network once.
"""

import json
import math
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    collect_list,
    from_json,
    lit,
    posexplode,
    row_number,
    size,
    spark_partition_id,
    struct,
    xxhash64,
)

from tillhouse.functions.hashing import DEFAULT_SEED, hash_to_bucket
from tillhouse.llm.documents import packed, working_space
from tillhouse.operators.joins import bloom_filter_matches, bloom_filter_misses
from tillhouse.sources.scratch import materialize

# Caps the size of the communication matrix, and therefore of everything that is collected or broadcast.
_MAX_MATRIX_CELLS = 2**20
_MIN_PARTITION_ROWS = 256
# NumPy's hypergeometric sampler requires a population smaller than this.
_LARGEST_URN = 10**9


def shuffle_into_shards(
    docs: DataFrame,
    shards: int,
    seed: int = DEFAULT_SEED,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Assign each row a `shard` and a consecutive, zero-based `slot` within it. Shard sizes differ by at most one.

    Source partitions are determined by a hash of `keys`, not by file splits, so the same rows and seed give the
    same shuffle on any cluster and after any retry. Rows with duplicate or null keys are shuffled independently,
    however many there are. Only rows with identical keys and text may swap positions between runs.
    """
    if not 0 < shards <= _MAX_MATRIX_CELLS:
        raise ValueError(f"shards must be between 1 and {_MAX_MATRIX_CELLS}")
    with working_space(docs.sparkSession) as keep:
        rows_df = _with_unique_row_key(
            packed(docs.drop("shard", "slot"), xxhash64(*keys).alias("identity")), keep
        )
        # XXH64 of one 64-bit integer is a bijection, so the random sort key `turn` is unique per row.
        rows_df = rows_df.select(
            "row", struct(xxhash64(lit(seed), "copy", "identity"), "copy").alias("turn")
        )
        sort_keys_df = materialize(rows_df.select("turn"))
        num_rows = sort_keys_df.count()
        target_partitions = max(shards, math.ceil(num_rows / _MIN_PARTITION_ROWS))
        num_partitions, buckets_per_shard = (
            min(n, _MAX_MATRIX_CELLS // shards)
            for n in (target_partitions, math.ceil(target_partitions / shards))
        )
        bucket_cols = {
            "source": hash_to_bucket(num_partitions, seed + 1, "turn").cast("int"),
            "lane": hash_to_bucket(buckets_per_shard, seed + 2, "turn"),
        }
        rows_df, sort_keys_df = rows_df.withColumns(
            bucket_cols
        ), sort_keys_df.withColumns(bucket_cols)

        partition_sizes = np.zeros(num_partitions, np.int64)
        for source, count in sort_keys_df.groupBy("source").count().collect():
            partition_sizes[source] = count
        matrix = sample_communication_matrix(
            partition_sizes,
            (num_rows + np.arange(shards)[::-1]) // shards,
            np.random.default_rng(seed),
        )
        quotas_df = keep(_compute_shard_quotas(sort_keys_df, matrix))
        offsets_df = keep(
            _compute_row_offsets(
                _assign_shards(sort_keys_df, quotas_df), "shard", "lane"
            )
        )

    # Randomly ordering each random bucket (`lane`) permutes a shard uniformly without one task holding all of it.
    bucket_window = Window.partitionBy("shard", "lane").orderBy(
        xxhash64(lit(seed + 3), "turn"), "turn"
    )
    sharded_df = _assign_shards(rows_df, quotas_df).withColumn(
        "place", row_number().over(bucket_window) - 1
    )
    sharded_df = sharded_df.join(broadcast(offsets_df), ["shard", "lane"])
    return sharded_df.select(
        "row.*", "shard", (col("before") + col("place")).alias("slot")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, with one `shard=<n>` partition per shard and each file sorted by `slot`."""
    sharded_df.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )


def sample_communication_matrix(
    partition_sizes: np.ndarray, shard_sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample how many rows each partition sends to each shard, drawing shard by shard without replacement."""
    matrix = np.zeros((len(partition_sizes), len(shard_sizes)), np.int64)
    remaining = partition_sizes.copy()
    for shard, shard_size in enumerate(shard_sizes):
        matrix[:, shard] = _sample_hypergeometric(remaining, int(shard_size), rng)
        remaining -= matrix[:, shard]
    return matrix


def _sample_hypergeometric(
    counts: np.ndarray, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Draw a multivariate hypergeometric sample.

    Populations too large for NumPy are halved by binomial thinning, which is valid as each half is a uniform subset.
    """
    if counts.sum() < _LARGEST_URN:
        return rng.multivariate_hypergeometric(counts, sample_size)
    half = rng.binomial(counts, 0.5)
    if half.sum() >= sample_size:
        return _sample_hypergeometric(half, sample_size, rng)
    return half + _sample_hypergeometric(
        counts - half, sample_size - int(half.sum()), rng
    )


def _with_unique_row_key(
    df: DataFrame, keep: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add a `copy` number so that (`identity`, `copy`) is unique. Only rows with possibly duplicate keys are shuffled.

    To avoid skew, those rows also have their text hashed into `identity` and are numbered per input partition.
    """
    duplicate_keys_df = keep(df.groupBy("identity").count().filter("count > 1"))
    if duplicate_keys_df.isEmpty():
        return df.withColumn("copy", lit(0).cast("bigint"))
    key_cols = {
        "identity": xxhash64("identity", "row.text"),
        "split": spark_partition_id(),
    }
    candidates_df = materialize(
        bloom_filter_matches(df, duplicate_keys_df, "identity").withColumns(key_cols)
    )
    copy_number = col("before") + row_number().over(
        Window.partitionBy(*key_cols).orderBy("identity")
    )
    numbered_df = candidates_df.join(
        _compute_row_offsets(candidates_df, *key_cols), list(key_cols)
    ).select(*df.columns, copy_number.alias("copy"))
    return (
        bloom_filter_misses(df, duplicate_keys_df, "identity")
        .withColumn("copy", lit(0))
        .unionByName(keep(numbered_df))
    )


def _compute_row_offsets(df: DataFrame, group_col: str, subgroup_col: str) -> DataFrame:
    """Return each subgroup's offset as `before`: the number of rows in earlier subgroups of the same group."""
    running_total = F.sum("count").over(
        Window.partitionBy(group_col).orderBy(subgroup_col)
    )
    return (
        df.groupBy(group_col, subgroup_col)
        .count()
        .select(group_col, subgroup_col, (running_total - col("count")).alias("before"))
    )


def _compute_shard_quotas(sort_keys_df: DataFrame, matrix: np.ndarray) -> DataFrame:
    """Sort each `source` by `turn` and split it according to `matrix`. `openings` lists each shard's lower bound."""
    end_offsets = from_json(
        lit(json.dumps(matrix.cumsum(axis=1).tolist())), "array<array<bigint>>"
    )
    offsets_df = sort_keys_df.sparkSession.range(1, numPartitions=1).select(
        posexplode(end_offsets).alias("source", "ends")
    )
    ranked_df = sort_keys_df.withColumn(
        "rank", F.count("*").over(Window.partitionBy("source").orderBy("turn")) - 1
    )
    lower_bounds_df = ranked_df.join(broadcast(offsets_df), "source").filter(
        "rank = 0 OR array_contains(ends, rank)"
    )
    shard = size(F.filter("ends", lambda end: end <= col("rank"))).alias("shard")
    return lower_bounds_df.groupBy("source").agg(
        collect_list(struct("turn", shard)).alias("openings")
    )


def _assign_shards(df: DataFrame, quotas_df: DataFrame) -> DataFrame:
    """Assign each row to the `shard` whose sort key range contains its `turn`."""
    lower_bounds = F.filter("openings", lambda bound: bound["turn"] <= col("turn"))
    return (
        df.join(broadcast(quotas_df), "source")
        .withColumn("shard", array_max(lower_bounds["shard"]))
        .drop("openings")
    )
