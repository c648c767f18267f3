"""Sales reports based on order line items: product margins and subtotal reconciliation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, rank

from tillhouse.functions.dates import period_start
from tillhouse.functions.money import MONEY_TOTAL_TYPE, sum_or_zero
from tillhouse.operators.facts import count_units_sold, with_product_details
from tillhouse.operators.staging import Staging


def monthly_product_margins(staging: Staging) -> DataFrame:
    """Compute each product's monthly margin (list-price sales minus supply cost), ranked within the month.

    Unknown products are included with zero sales, and equal margins share a rank.
    """
    units_sold = count_units_sold(
        staging.items.filter(col("product_id").isNotNull()),
        staging.orders.filter(col("ordered_at").isNotNull()),
        period_start("ordered_at", "month").alias("order_month"),
    )
    rank_window = Window.partitionBy("order_month").orderBy(desc("profit_margin"))
    return (
        with_product_details(
            units_sold.groupBy("order_month", "product_id").agg(
                F.sum("units").alias("units"), count("*").alias("order_volume")
            ),
            staging.products,
            staging.supplies,
        )
        .groupBy("order_month", "product_id")
        .agg(
            F.sum("units").alias("units"),
            F.max("order_volume").alias("order_volume"),
            sum_or_zero(col("product_price") * col("units")).alias("list_sales"),
            sum_or_zero(col("supply_cost") * col("units")).alias("total_supply_cost"),
        )
        .withColumn(
            "profit_margin",
            (col("list_sales") - col("total_supply_cost")).cast(MONEY_TOTAL_TYPE),
        )
        .withColumn("rank", rank().over(rank_window))
    )


def subtotal_differences(order_facts: DataFrame) -> DataFrame:
    """Return orders whose subtotal differs from the sum of their items' list prices. Discounts are negative."""
    charged_subtotal = col("order_subtotal_raw")
    list_subtotal = col("order_items_subtotal")
    return order_facts.filter(charged_subtotal != list_subtotal).select(
        "order_id",
        "store_id",
        "ordered_at",
        "order_item_count",
        charged_subtotal,
        list_subtotal,
        (charged_subtotal - list_subtotal).cast(MONEY_TOTAL_TYPE).alias("difference"),
    )
