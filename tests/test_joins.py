"""Tests for skew joins and Bloom filter joins against large history tables."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tests.compare import assert_rows_equal, collect_rows
from tillhouse.operators import joins
from tillhouse.operators.facts import count_units_sold
from tillhouse.operators.joins import (
    lookup_join,
    bloom_filter_matches,
    skew_join,
    bloom_filter_misses,
    semi_join_batch,
    anti_join_batch,
)
from tillhouse.sources.scratch import get_checkpoint_dir


@pytest.fixture(autouse=True)
def nothing_is_small(spark, settings):
    get_checkpoint_dir(spark)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "32",
        }
    )


def make_skewed_df(spark, num_rows, hot_key, value_col):
    """Build a DataFrame where a third of the keys are `hot_key` and a sixth are null."""
    key = when(col("id") % 3 == 0, hot_key).when(
        col("id") % 6 != 1, col("id").cast("string")
    )
    return spark.range(num_rows, numPartitions=32).select(
        key.alias("key"), (col("id") % 2).alias(value_col)
    )


def largest_partition_fraction(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("other_hot", ["2", "4"])
def test_salted_join_matches_unsalted_join(spark, how, other_hot):
    left_df = make_skewed_df(spark, 300, "2", "left")
    right_df = make_skewed_df(spark, 120, other_hot, "right")
    salted_df = skew_join(left_df, right_df, "key", how)
    unsalted_df = left_df.join(right_df, "key", how)
    assert salted_df.columns == unsalted_df.columns
    assert_rows_equal(salted_df, collect_rows(unsalted_df))


def test_skew_join_distributes_hot_and_null_keys_when_joining_an_aggregate(spark):
    df = make_skewed_df(spark, 30_000, "hot", "value")
    counts_df = df.groupBy("key").count()
    assert (
        largest_partition_fraction(df.join(counts_df, "key", "left").checkpoint())
        > 1 / 3
    )
    assert (
        largest_partition_fraction(skew_join(df, counts_df, "key", "left").checkpoint())
        < 1 / 10
    )


def test_inner_skew_join_handles_right_side_skew(spark):
    df = make_skewed_df(spark, 30_000, "hot", "value")
    assert (
        largest_partition_fraction(
            skew_join(df.select("key").distinct(), df, "key").checkpoint()
        )
        < 1 / 10
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    history = spark.range(50_000)
    batch = spark.range(0, 60_000, 40)
    candidate_keys = {
        key for (key,) in collect_rows(bloom_filter_matches(history, batch, "id"))
    }
    matching_keys = set(range(0, 50_000, 40))
    assert matching_keys <= candidate_keys
    assert len(candidate_keys - matching_keys) < 1000
    assert_rows_equal(
        semi_join_batch(history, batch, "id"), [(key,) for key in matching_keys]
    )
    assert bloom_filter_matches(history, batch.limit(0), "id").isEmpty()


def test_bloom_filter_prunes_most_history_when_batch_exceeds_capacity(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "_SIEVE_ADDRESS_BITS", 8)
    candidate_keys = {
        key
        for (key,) in collect_rows(
            bloom_filter_matches(spark.range(100_000), spark.range(4000), "id")
        )
    }
    assert set(range(4000)) <= candidate_keys
    assert len(candidate_keys) < 25_000


@pytest.mark.parametrize("address_bits", [22, 3])
def test_anti_join_is_exact_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, address_bits
):
    monkeypatch.setattr(joins, "_SIEVE_ADDRESS_BITS", address_bits)
    history = make_skewed_df(spark, 3000, "hot", "value")
    batch = make_skewed_df(spark, 300, "2", "other")
    assert_rows_equal(
        anti_join_batch(history, batch, "key"),
        collect_rows(history.join(batch, "key", "left_anti")),
    )
    assert_rows_equal(
        bloom_filter_matches(history, batch, "key").union(
            bloom_filter_misses(history, batch, "key")
        ),
        collect_rows(history),
    )


def test_lookup_join_distributes_hot_key_from_single_input_partition(spark):
    key = when(col("id") < 10_000, -1).otherwise(col("id"))
    df = spark.range(40_000, numPartitions=4).withColumn("key", key)
    assert (
        largest_partition_fraction(
            lookup_join(df, df.groupBy("key").count(), "key").checkpoint()
        )
        < 1 / 10
    )


def test_count_units_sold_avoids_join_explosion_on_duplicate_keys(spark):
    df = make_skewed_df(spark, 600_000, "hot", "value").select(
        col("key").alias("order_id"), lit("F1").alias("product_id")
    )
    assert count_units_sold(df, df).agg(F.max("units")).first()[0] == 200_000**2
