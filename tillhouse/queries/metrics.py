"""Queries for revenue, order volume, supply cost and profit, computed directly from the raw tables."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.functions.dates import each_day
from tillhouse.operators import metrics, sales
from tillhouse.operators.facts import staged_order_facts
from tillhouse.operators.staging import Staging
from tillhouse.sources.scratch import materialize

# Saved metric queries over filtered orders: (filter predicate, group-by columns, time grain).
FILTERED_REQUESTS = {
    "large": ("order_total >= 20.00", ["store_id"], "week"),
    "food": ("food_item_count > 0", ["customer_id"], "quarter"),
    "refunds": ("order_total < 0", ["order_id"], "day"),
    "drinks": ("drink_item_count > food_item_count", [], "month"),
    "recent": (
        "ordered_at >= TIMESTAMP_NTZ '2024-10-01 00:00:00'",
        ["customer_id", "store_id"],
        None,
    ),
}


def daily_revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and order volume for each day that has orders."""
    orders = Staging.of_folder(spark, data_dir).orders
    return metrics.metric_query(
        orders, ("revenue", "order_volume"), grain="day", period_name="order_date"
    )


def daily_metrics_on_spine(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2024, 9, 1),
    end_date: date = date(2024, 9, 5),
) -> DataFrame:
    """Compute daily revenue and order counts over an inclusive range, sorted by date. Days without orders get nulls."""
    orders = Staging.of_folder(spark, data_dir).orders
    series = metrics.build_daily_series(
        orders, metrics.time_spine(spark), start_date, end_date
    )
    return series.orderBy("date_day")


def store_metrics_on_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each known store's revenue and order count for every day of the time spine, with no gaps."""
    staging = Staging.of_folder(spark, data_dir)
    stores = staging.stores.select("store_id").dropna().distinct()
    spine = stores.withColumn(
        "date_day", each_day(metrics.CALENDAR_START, metrics.CALENDAR_END)
    )
    return metrics.build_daily_series(staging.orders, spine)


def metrics_by_time_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all four metrics by day, week, month, quarter and year."""
    return metrics.aggregate_metrics_by_grain(_build_order_facts(spark, data_dir))


def metrics_by_store_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all four metrics by store and month."""
    orders = _build_order_facts(spark, data_dir)
    return metrics.metric_query(
        orders, by=["store_id"], grain="month", period_name="order_month"
    )


def metrics_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all four metrics over each customer's lifetime."""
    return metrics.metric_query(_build_order_facts(spark, data_dir), by=["customer_id"])


def metrics_with_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all four metrics for each of the `FILTERED_REQUESTS`, materializing the order facts once."""
    orders = materialize(_build_order_facts(spark, data_dir))
    results = [
        metrics.metric_query(
            orders, by=group_by, grain=grain, where=predicate
        ).withColumn("request", lit(name))
        for name, (predicate, group_by, grain) in FILTERED_REQUESTS.items()
    ]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), results
    )
    return combined_df.select(
        "request",
        "order_id",
        "customer_id",
        "store_id",
        "period_start",
        *metrics.METRICS
    )


def loss_making_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics for the order ids whose supply cost exceeds their revenue, including refunds."""
    return metrics.metric_query(
        _build_order_facts(spark, data_dir), by=["order_id"]
    ).filter(col("profit_margin") < 0)


def approx_order_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct order and customer counts by store and month, with subtotals, for dashboards."""
    return metrics.estimate_volumes(Staging.of_folder(spark, data_dir).orders)


def order_subtotal_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders whose charged subtotal differs from the sum of their items' list prices."""
    return sales.subtotal_differences(_build_order_facts(spark, data_dir))


def product_margin_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products within each month by margin (list-price sales minus supply cost)."""
    return sales.monthly_product_margins(Staging.of_folder(spark, data_dir))


def _build_order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged_order_facts(Staging.of_folder(spark, data_dir))
