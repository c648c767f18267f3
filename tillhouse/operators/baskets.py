"""Market basket analysis: order lines, baskets and item co-occurrence counts.

An item is a product name, matched exactly. An order line is one unit of a named product sold in a known order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    sequence,
    sort_array,
    sqrt,
    struct,
    when,
)

from tillhouse.operators.facts import count_rows_per_order
from tillhouse.operators.joins import lookup_join
from tillhouse.session import get_task_count
from tillhouse.sources.scratch import materialize

# Product attributes included in each order line.
PRODUCT_COLUMNS = (
    "item",
    "product_id",
    "product_price",
    "product_type",
    "is_food_item",
    "is_drink_item",
)

_CHUNK_ITEMS = 256


def filter_named_products(products: DataFrame) -> DataFrame:
    """Return the `PRODUCT_COLUMNS` of staged products with a non-null name."""
    return (
        products.withColumnRenamed("product_name", "item")
        .filter("item IS NOT NULL")
        .select(*PRODUCT_COLUMNS)
    )


def aggregate_order_lines(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate staged items by order and named product, returning `order_id`, the `PRODUCT_COLUMNS` and `units`."""
    # The join leaves the items partitioned by order, so the aggregation needs no second shuffle.
    matched = lookup_join(
        items.select("order_id", "product_id").dropna(),
        count_rows_per_order(orders),
        "order_id",
        "inner",
    )
    units_sold = matched.groupBy("order_id", "product_id").agg(
        F.sum("copies").alias("units")
    )
    return units_sold.join(filter_named_products(products), "product_id").select(
        "order_id", *PRODUCT_COLUMNS, "units"
    )


def aggregate_order_lines_from_facts(item_facts: DataFrame) -> DataFrame:
    """Like `aggregate_order_lines`, but for stored item facts, which have food/drink flags but no product type name."""
    product_type = when(col("is_food_item"), "food").when(col("is_drink_item"), "drink")
    named_items = item_facts.withColumns(
        {"item": col("product_name"), "product_type": product_type}
    ).filter("item IS NOT NULL")
    return named_items.groupBy("order_id", *PRODUCT_COLUMNS).agg(
        count("*").alias("units")
    )


def build_order_baskets(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Build each known order's `basket`: its distinct items in ascending order, bounded in size by the product catalog.

    Items are aggregated map-side before a single shuffle, and the order is looked up once per basket.
    """
    named_items = items.join(filter_named_products(products), "product_id")
    baskets = named_items.groupBy("order_id").agg(
        sort_array(collect_set("item")).alias("basket")
    )
    return baskets.join(orders.select("order_id").distinct(), "order_id")


def shared_orders(
    baskets: DataFrame, weight: Column | None = None, chunk_items: int = _CHUNK_ITEMS
) -> DataFrame:
    """Count the baskets containing both `item` and `other_item`, for item <= other_item.

    Pairs are aggregated map-side, so only partial counts are shuffled. To avoid skew, baskets with more than
    `chunk_items` items are split into chunks first, and the chunk pairs are distributed across all tasks.
    """
    weighted = baskets.select(
        "basket", (lit(1) if weight is None else weight).alias("weight")
    )
    basket_size = array_size("basket")

    def explode_chunk_starts(start: Column) -> Column:
        return explode(sequence(start, basket_size, lit(chunk_items)))

    small_baskets = weighted.filter(basket_size <= chunk_items).select(
        col("basket").alias("items"), col("basket").alias("other_items"), "weight"
    )
    chunk_pairs = (
        weighted.filter(basket_size > chunk_items)
        .withColumn("start", explode_chunk_starts(lit(1)))
        .withColumn("other_start", explode_chunk_starts(col("start")))
        .select(
            F.slice("basket", "start", chunk_items).alias("items"),
            F.slice("basket", "other_start", chunk_items).alias("other_items"),
            "weight",
        )
        .groupBy("items", "other_items")
        .agg(F.sum("weight").alias("weight"))
        .repartition(get_task_count(baskets.sparkSession))
    )
    return (
        small_baskets.unionByName(chunk_pairs)
        .select(explode("items").alias("item"), "other_items", "weight")
        .select("item", explode("other_items").alias("other_item"), "weight")
        .filter(col("item") <= col("other_item"))
        .groupBy("item", "other_item")
        .agg(F.sum("weight").alias("shared_orders"))
    )


def compute_co_purchase_similarity(baskets: DataFrame) -> DataFrame:
    """Compute the cosine similarity of items' order sets, in both directions. Pairs never sold together are omitted."""
    pair_counts = materialize(shared_orders(baskets))
    is_self_pair = col("item") == col("other_item")
    order_counts = pair_counts.filter(is_self_pair).select(
        "item", col("shared_orders").cast("double").alias("orders")
    )
    symmetric_pairs = array(
        struct("item", "other_item"),
        struct(col("other_item").alias("item"), col("item").alias("other_item")),
    )
    similarity = col("shared_orders") / sqrt(col("orders") * col("other_orders"))
    return (
        pair_counts.filter(~is_self_pair)
        .join(order_counts, "item")
        .join(order_counts.toDF("other_item", "other_orders"), "other_item")
        .select(
            inline(symmetric_pairs), "shared_orders", similarity.alias("similarity")
        )
    )
