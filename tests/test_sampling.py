"""Tests for ID encoding, train/test splitting and negative sampling."""

import math
from collections import Counter, defaultdict

from pyspark.sql.functions import col, when

from tests.cafe import parse_timestamp
from tests.compare import assert_rows_equal, connect_duckdb, collect_rows
from tillhouse.operators.ordering import encode_ids
from tillhouse.queries import neural, ranker
from tillhouse.queries.hybrid_sql import LINES

PURCHASES_SCHEMA = "order_id string, ordered_at timestamp_ntz, product_id string"
NOON = parse_timestamp("2024-05-01 12:00")


def is_within_sampling_error(count, expected):
    return abs(count - expected) <= 5 * math.sqrt(expected) + 3


def test_encoded_ids_are_contiguous_across_range_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    names_df = spark.range(3000).select(
        when(col("id") > 0, (col("id") % 1000).cast("string")).alias("name")
    )
    encoded_df, count = encode_ids(names_df, "name", "idx")
    assert count == 1000
    assert_rows_equal(
        encoded_df,
        [(name, idx) for idx, name in enumerate(sorted(map(str, range(1000))))],
    )


def test_train_test_split_preserves_all_purchases(spark, messy_dir):
    key_cols = ["order_item_id", "order_id", "product_id"]
    split_df = ranker.train_test_split(spark, messy_dir)
    assert_rows_equal(
        split_df.select(*key_cols),
        collect_rows(ranker.ranker_features(spark, messy_dir).select(*key_cols)),
    )
    assert {row.split for row in split_df.collect()} == {"train", "test"}


def test_negative_samples_exclude_purchased_products_and_use_cheapest_listing(
    spark, messy_dir
):
    products_by_order = defaultdict(set)
    order_keys = set()
    for row in ranker.train_test_split(spark, messy_dir).collect():
        products_by_order[row.order_id].add(row.product_id)
        order_keys.add((row.order_id, row.ordered_at))
    negatives = ranker.unbought_negative_samples(spark, messy_dir).collect()

    assert_rows_equal(
        [row[:3] for row in negatives],
        [(*order_key, draw_no) for order_key in order_keys for draw_no in (1, 2)],
    )
    candidate_products = set().union(*products_by_order.values())
    assert all(
        row.product_id in candidate_products - products_by_order[row.order_id]
        for row in negatives
    )
    assert {row[4:] for row in negatives if row.product_id == "F2"} == {(12.0, 0, 0, 0)}


def test_uniform_negatives_match_positive_count_and_sample_ids_uniformly(
    spark, messy_dir
):
    samples = collect_rows(neural.uniform_negative_samples(spark, messy_dir))
    encoded_ids_sql = "dense_rank() over (order by order_id) - 1, dense_rank() over (order by item) - 1"
    positives = (
        connect_duckdb(messy_dir)
        .execute(f"select {encoded_ids_sql}, 1 from ({LINES})")
        .fetchall()
    )
    assert_rows_equal([row for row in samples if row[2] == 1], positives)

    negatives = [row for row in samples if row[2] == 0]
    assert len(negatives) == len(positives)
    for col_idx in (0, 1):
        ids, sample_counts = {row[col_idx] for row in positives}, Counter(
            row[col_idx] for row in negatives
        )
        assert set(sample_counts) <= ids
        assert all(
            is_within_sampling_error(
                sample_counts[encoded_id], len(positives) / len(ids)
            )
            for encoded_id in ids
        )
