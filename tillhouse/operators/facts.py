"""Item and order facts, built from staged rows.

Nothing is deduplicated here: a duplicate order or product fans out its items, and the data quality checks
report it. When only totals are needed, duplicates are counted first and the counts multiplied, so that
a hot order id produces one row rather than the Cartesian product of its orders and items.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, xxhash64

from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.functions.money import MONEY_TOTAL_TYPE, total
from tillhouse.operators.joins import hot_keys, salted_join, skew_join
from tillhouse.operators.staging import Staging
from tillhouse.session import run_concurrently
from tillhouse.sources import schemas

# Order-level measures aggregated from items, mapped to their data types.
ITEM_MEASURES = {
    "order_supply_cost": MONEY_TOTAL_TYPE,
    "order_items_subtotal": MONEY_TOTAL_TYPE,
    "order_item_count": "bigint",
    "food_item_count": "bigint",
    "drink_item_count": "bigint",
}


def compute_product_supply_cost(supplies: DataFrame) -> DataFrame:
    """Compute the supply cost per unit of each product, including perishable and non-perishable supplies."""
    return supplies.groupBy("product_id").agg(total("supply_cost").alias("supply_cost"))


def _join_product_listings(items: DataFrame, products: DataFrame) -> DataFrame:
    listings = products.select(
        "product_id", "product_name", "product_price", "is_food_item", "is_drink_item"
    )
    return items.join(listings, "product_id", "left")


def _with_supply_cost(
    df: DataFrame, hot_product_hashes: list[int], supplies: DataFrame
) -> DataFrame:
    """Add `supply_cost` to `df`. Hot keys come from the source items, to avoid running a join just to sample it."""
    return salted_join(
        df,
        compute_product_supply_cost(supplies),
        "product_id",
        "left",
        hot_product_hashes,
    )


def with_product_details(
    items: DataFrame, products: DataFrame, supplies: DataFrame
) -> DataFrame:
    """Enrich `items` with product name, price, flags and supply cost, which are null where there is no match."""
    return _with_supply_cost(
        _join_product_listings(items, products), hot_keys(items, "product_id"), supplies
    )


def sold_units(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Build item facts without supply cost. These are the recommenders' only training input."""
    return _join_product_listings(
        skew_join(items, orders.select("order_id", "ordered_at"), "order_id"), products
    )


def item_facts(
    items: DataFrame, orders: DataFrame, products: DataFrame, supplies: DataFrame
) -> DataFrame:
    """Return each unit sold with its order timestamp and product details. Items without an order are dropped."""
    sampling_jobs = [
        partial(sold_units, items, orders, products),
        partial(hot_keys, items, "product_id"),
    ]
    facts = _with_supply_cost(
        *run_concurrently(items.sparkSession, sampling_jobs), supplies
    )
    return facts.select(*schemas.column_names(schemas.ITEM_FACTS))


def aggregate_order_items(facts: DataFrame) -> DataFrame:
    """Aggregate item facts into `ITEM_MEASURES` per order id."""
    return facts.groupBy("order_id").agg(
        total("supply_cost").alias("order_supply_cost"),
        total("product_price").alias("order_items_subtotal"),
        count("order_item_id").alias("order_item_count"),
        count_if("is_food_item").alias("food_item_count"),
        count_if("is_drink_item").alias("drink_item_count"),
    )


def order_facts(orders: DataFrame, item_totals: DataFrame) -> DataFrame:
    """Return every order with its amounts and `aggregate_order_items` measures, which are 0 if it has no items."""
    return skew_join(orders, item_totals, "order_id", "left").select(
        "order_id",
        "customer_id",
        "store_id",
        "ordered_at",
        col("subtotal").alias("order_subtotal_raw"),
        "tax_paid",
        "order_total",
        *(
            coalesce(name, lit(0).cast(dtype)).alias(name)
            for name, dtype in ITEM_MEASURES.items()
        ),
    )


def count_rows_per_order(orders: DataFrame, *by: Column | str) -> DataFrame:
    """Count rows as `copies`, grouped by order id and the `by` columns."""
    return orders.groupBy("order_id", *by).agg(count("*").alias("copies"))


def count_units_sold(
    items: DataFrame, orders: DataFrame, *by: Column | str
) -> DataFrame:
    """Count the rows of the item-order join as `units`, grouped by order, product and the order's `by` columns."""
    item_counts = items.groupBy("order_id", "product_id").agg(count("*").alias("units"))
    joined = item_counts.join(count_rows_per_order(orders, *by), "order_id")
    return joined.withColumn("units", col("units") * col("copies")).drop("copies")


def staged_item_rollup(staging: Staging) -> DataFrame:
    """Compute the result of `aggregate_order_items` over the full item facts, without building those facts."""
    item_totals = aggregate_order_items(
        with_product_details(staging.items, staging.products, staging.supplies)
    )
    scaled_totals = [
        (col(name) * col("copies")).cast(dtype).alias(name)
        for name, dtype in ITEM_MEASURES.items()
    ]
    return item_totals.join(count_rows_per_order(staging.orders), "order_id").select(
        "order_id", *scaled_totals
    )


def staged_order_facts(staging: Staging) -> DataFrame:
    """Build the full order facts directly from staging, for reports that do not need a stored table."""
    return order_facts(staging.orders, staged_item_rollup(staging))


def find_changed_order_ids(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Return the order ids, including null, whose rows differ between `stored` and `expected`.

    Duplicate rows count toward the comparison; audit columns do not. Orders are compared by row count and
    two sums of 64-bit row hashes, which avoids shuffling full rows.
    """
    common_schema = stored.select(expected.columns).union(expected).schema
    values = [col(field.name).cast(field.dataType) for field in common_schema]
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = [*values, *(value.isNull() for value in values)]
    checksum_exprs = {
        f"hash_{seed}": xxhash64(lit(seed), *hash_inputs).cast("decimal(20,0)")
        for seed in (1, 2)
    }
    checksum_exprs["rows"] = lit(1)

    def hash_orders(df: DataFrame, side: str) -> DataFrame:
        sums = (F.sum(expr).alias(name) for name, expr in checksum_exprs.items())
        return df.groupBy("order_id").agg(struct(*sums).alias(side))

    is_changed = ~col("stored").eqNullSafe(col("wanted"))
    diffs = (
        hash_orders(stored, "stored")
        .join(hash_orders(expected, "wanted"), "order_id", "full")
        .filter(is_changed)
    )
    # Null keys do not match in the join, so merge the null order id's two rows before comparing again.
    merged = diffs.groupBy("order_id").agg(
        *(F.max(side).alias(side) for side in ("stored", "wanted"))
    )
    return merged.filter(is_changed).select("order_id")


def filter_after_watermark(
    df: DataFrame, time_column: str, watermark: datetime | None
) -> DataFrame:
    """Return rows strictly after `watermark`, or all rows if it is None. The filter is pushed down to the scan."""
    return (
        df
        if watermark is None
        else df.filter(col(time_column) > timestamp_ntz_literal(watermark))
    )


def with_audit_columns(df: DataFrame, job_id: str, loaded_at: datetime) -> DataFrame:
    """Add the load timestamp and job id of the run that writes the rows."""
    return df.withColumns({"data_loaded_at": lit(loaded_at), "job_id": lit(job_id)})
