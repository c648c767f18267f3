"""Tests for physical plan properties that affect scalability."""

import re

import pytest

from tests.cafe import parse_timestamp
from tillhouse.operators.facts import filter_after_watermark
from tillhouse.operators.staging import Staging
from tillhouse.queries import hybrid, metrics, neural, ranker, staging


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def nothing_is_small(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )


@pytest.mark.parametrize(
    "query",
    [
        staging.check_relationships,
        metrics.metrics_by_time_grain,
        metrics.store_metrics_on_spine,
        metrics.product_margin_by_month,
        hybrid.hybrid_scores,
        hybrid.hybrid_recommend,
        hybrid.item_content_similarity,
        ranker.unbought_negative_samples,
        neural.encode_ids,
        neural.embedding_neighbors,
    ],
)
def test_plan_avoids_broadcast_cartesian_product_single_partition_and_python_udf(
    spark, messy_dir, query
):
    plan = get_executed_plan(query(spark, messy_dir))
    assert not re.search(
        "Broadcast|CartesianProduct|SinglePartition|BatchEvalPython", plan
    )


def test_watermark_and_date_range_predicates_are_pushed_down(spark, messy_dir):
    orders = filter_after_watermark(
        Staging.of_folder(spark, messy_dir).orders,
        "ordered_at",
        parse_timestamp("2024-07-01"),
    )
    assert "GreaterThan(ordered_at,2024-07-01" in get_executed_plan(orders)
    daily_plan = get_executed_plan(metrics.daily_metrics_on_spine(spark, messy_dir))
    assert "GreaterThanOrEqual(ordered_at,2024-09-01" in daily_plan
    assert "LessThan(ordered_at,2024-09-06" in daily_plan
    assert (
        "ReadSchema: struct<id:string,ordered_at:timestamp_ntz,order_total:bigint>"
        in daily_plan
    )


def test_baskets_shuffle_items_and_orders_once_each(spark, messy_dir, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    assert (
        get_executed_plan(hybrid.order_baskets(spark, messy_dir)).count(
            "Exchange hashpartitioning"
        )
        == 2
    )


def test_sales_lines_shuffle_items_once(spark, sample_dir):
    exchanges = re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\)",
        get_executed_plan(hybrid.sales_lines(spark, sample_dir)),
    )
    assert (
        sorted(re.sub(r"#\d+", "", keys) for keys in exchanges)
        == ["order_id"] * 2 + ["product_id"] * 2
    )


def test_full_matrix_is_built_after_last_shuffle_and_null_anchor_is_salted(
    spark, sample_dir
):
    salted_join_pattern = r"Join \[anchor_key#\d+, salt#\d+\]"
    scores_plan = get_executed_plan(hybrid.hybrid_scores(spark, sample_dir))
    assert re.search(salted_join_pattern, scores_plan[: scores_plan.index("Exchange")])
    assert re.search(
        salted_join_pattern,
        get_executed_plan(hybrid.hybrid_recommend(spark, sample_dir)),
    )


def test_full_matrix_is_distributed_across_partitions_for_small_inputs(
    spark, sample_dir, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "64m"})
    partition_ids_df = hybrid.hybrid_scores(spark, sample_dir).selectExpr(
        "spark_partition_id() AS task"
    )
    partition_sizes = [
        row["count"] for row in partition_ids_df.groupBy("task").count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3
