"""Staging layer: rename and cast raw columns to the warehouse schema. No rows are filtered out."""

from functools import cached_property, partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.functions.dates import start_of_day
from tillhouse.functions.hashing import surrogate_key
from tillhouse.functions.money import cents_to_dollars
from tillhouse.sources.landing import RawTables
from tillhouse.sources.views import publish

# The product types classified as food and as drink.
FOOD_TYPE = "food"
DRINK_TYPE = "beverage"

ORDER_AMOUNTS = ("subtotal", "tax_paid", "order_total")


def stage_customers(raw: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Stage customers with renamed columns, plus any raw `passthrough_cols`."""
    return raw.select(
        col("id").alias("customer_id"),
        col("name").alias("customer_name"),
        *passthrough_cols,
    )


def stage_orders(raw: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Stage orders with renamed keys and amounts in both cents and dollars, plus any raw `passthrough_cols`."""
    return raw.select(
        col("id").alias("order_id"),
        "store_id",
        col("customer").alias("customer_id"),
        "ordered_at",
        *(col(amount).alias(f"{amount}_cents") for amount in ORDER_AMOUNTS),
        *(cents_to_dollars(amount).alias(amount) for amount in ORDER_AMOUNTS),
        *passthrough_cols,
    )


def stage_items(raw: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Stage order items (one row per unit sold) with renamed keys, plus any raw `passthrough_cols`."""
    return raw.select(
        col("id").alias("order_item_id"),
        "order_id",
        col("sku").alias("product_id"),
        *passthrough_cols,
    )


def stage_products(
    raw: DataFrame, food_type: str = FOOD_TYPE, drink_type: str = DRINK_TYPE
) -> DataFrame:
    """Stage products with prices in dollars and non-null food and drink flags."""
    return raw.select(
        col("sku").alias("product_id"),
        col("name").alias("product_name"),
        col("type").alias("product_type"),
        col("description").alias("product_description"),
        cents_to_dollars("price").alias("product_price"),
        col("type").eqNullSafe(food_type).alias("is_food_item"),
        col("type").eqNullSafe(drink_type).alias("is_drink_item"),
    )


def stage_stores(raw: DataFrame) -> DataFrame:
    """Stage stores with the opening timestamp truncated to midnight."""
    return raw.select(
        col("id").alias("store_id"),
        col("name").alias("store_location"),
        col("tax_rate").alias("location_tax_rate"),
        start_of_day("opened_at").alias("store_opened_date"),
    )


def stage_supplies(raw: DataFrame) -> DataFrame:
    """Stage the bill of materials. A supply can be used in many products, so the surrogate key combines both ids."""
    return raw.select(
        surrogate_key("id", "sku").alias("supply_uuid"),
        col("id").alias("supply_id"),
        col("sku").alias("product_id"),
        col("name").alias("supply_name"),
        cents_to_dollars("cost").alias("supply_cost"),
        col("perishable").alias("is_perishable_supply"),
    )


# Maps each staging view to its raw source table.
VIEW_SOURCES = {
    "stg_customer": "raw_customers",
    "stg_orders": "raw_orders",
    "stg_order_items": "raw_items",
    "stg_products": "raw_products",
    "stg_stores": "raw_stores",
    "stg_supplies": "raw_supplies",
}


class Staging:
    """The six staging views over a set of raw tables."""

    def __init__(
        self, raw: RawTables, food_type: str = FOOD_TYPE, drink_type: str = DRINK_TYPE
    ) -> None:
        self.raw = raw
        self.food_type = food_type
        self.drink_type = drink_type

    @classmethod
    def of_folder(cls, spark: SparkSession, data_dir: str) -> Self:
        """Create the staging views over the raw tables in `data_dir`."""
        return cls(RawTables.in_folder(spark, data_dir))

    @cached_property
    def customers(self) -> DataFrame:
        return stage_customers(self.raw["raw_customers"])

    @cached_property
    def orders(self) -> DataFrame:
        return stage_orders(self.raw["raw_orders"])

    @cached_property
    def items(self) -> DataFrame:
        return stage_items(self.raw["raw_items"])

    @cached_property
    def products(self) -> DataFrame:
        return stage_products(self.raw["raw_products"], self.food_type, self.drink_type)

    @cached_property
    def stores(self) -> DataFrame:
        return stage_stores(self.raw["raw_stores"])

    @cached_property
    def supplies(self) -> DataFrame:
        return stage_supplies(self.raw["raw_supplies"])

    def view(self, name: str) -> DataFrame:
        """Return a view in `VIEW_SOURCES` by name, reading only its source table."""
        return getattr(self, VIEW_SOURCES[name].removeprefix("raw_"))

    def views(self) -> dict[str, DataFrame]:
        """Return all six views, keyed by name."""
        return {name: self.view(name) for name in VIEW_SOURCES}

    def publish(self) -> dict[str, DataFrame]:
        """Register the views with Spark SQL under their names. No data is materialized."""
        views = self.views()
        for name in views:
            publish(name, partial(views.get, name))
        return views
