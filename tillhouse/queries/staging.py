"""Queries for the staging views and their data quality violations."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.operators.checks import NotNull, Textual, Unique
from tillhouse.operators.staging import ORDER_AMOUNTS, Staging
from tillhouse.plans.layers import (
    ITEM_ORDER_FK_CHECK,
    ORDER_BALANCE_CHECK,
    ORDER_CUSTOMER_FK_CHECK,
    STAGING_CHECKS,
)
from tillhouse.session import run_concurrently, create_local_dataframe
from tillhouse.sources.landing import input_path
from tillhouse.sources.schemas import RAW_TABLES


def stg_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with warehouse column names."""
    return Staging.of_folder(spark, data_dir).customers


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with renamed keys and amounts in both cents and decimal dollars."""
    return Staging.of_folder(spark, data_dir).orders


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order items, one row per unit sold, with warehouse column names."""
    return Staging.of_folder(spark, data_dir).items


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with dollar prices and flags for food and drink."""
    return Staging.of_folder(spark, data_dir).products


def stg_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stores with the opening timestamp truncated to the day."""
    return Staging.of_folder(spark, data_dir).stores


def stg_supplies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return supplies with dollar costs and a surrogate key per supply-product pair."""
    return Staging.of_folder(spark, data_dir).supplies


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate keys in each staging view with their occurrence counts."""
    views = Staging.of_folder(spark, data_dir).views()
    duplicates = [
        check.violations(views).select(
            *check.labels(), col(check.column).alias("key_value"), "occurrences"
        )
        for check in STAGING_CHECKS
        if isinstance(check, Unique)
    ]
    return reduce(DataFrame.unionByName, duplicates)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders and items with nulls in required columns, one row per violation."""
    staging = Staging.of_folder(spark, data_dir)
    views = {
        "stg_orders": staging.orders.select(
            "order_id", "customer_id", "ordered_at", "order_total_cents"
        ),
        "stg_order_items": staging.items,
    }
    violations = [
        check.violations(views).select(*check.labels(), "*")
        for check in STAGING_CHECKS
        if isinstance(check, NotNull) and check.table in views
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), violations)


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with unknown customers and items with unknown orders, each with its unmatched foreign key."""
    staging = Staging.of_folder(spark, data_dir)
    views = {
        "stg_customer": staging.customers,
        "stg_orders": staging.orders,
        "stg_order_items": staging.items,
    }
    orphans = [
        check.violations(views).select(
            *check.labels(),
            col(primary_key).alias("row_id"),
            col(check.column).alias("missing_key"),
        )
        for check, primary_key in (
            (ORDER_CUSTOMER_FK_CHECK, "order_id"),
            (ITEM_ORDER_FK_CHECK, "order_item_id"),
        )
    ]
    return reduce(DataFrame.unionByName, orphans)


def check_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose total minus tax does not match the subtotal to the cent."""
    unbalanced = ORDER_BALANCE_CHECK.violations(
        {"stg_orders": stg_orders(spark, data_dir)}
    )
    return unbalanced.select(
        "order_id", "store_id", "customer_id", "ordered_at", *ORDER_AMOUNTS
    )


def check_textual(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the non-string columns in the raw tables. Types are read from the files, not the declared schemas."""
    raw_dfs = run_concurrently(
        spark,
        [
            partial(spark.read.parquet, input_path(data_dir, name))
            for name in RAW_TABLES
        ],
    )
    non_string_columns = [
        (name, column, data_type)
        for name, df in zip(RAW_TABLES, raw_dfs, strict=True)
        for column in df.columns
        if (data_type := Textual(name, column).wrong_type(df))
    ]
    return create_local_dataframe(
        spark,
        non_string_columns,
        "table_name string, column_name string, data_type string",
    )
