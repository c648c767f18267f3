"""Build the fact tables in full, or load them incrementally by replaying raw data by landing date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, zeroifnull

from tillhouse.functions.dates import period_start
from tillhouse.functions.money import sum_or_zero
from tillhouse.operators import facts
from tillhouse.operators.staging import Staging
from tillhouse.plans.customers import upsert_customer_batch
from tillhouse.plans.fact_loads import (
    load_facts,
    load_item_facts,
    repair_facts,
    iter_backfill_runs,
)
from tillhouse.plans.quarantine import build_clean_facts
from tillhouse.plans.runs import Run
from tillhouse.plans.warehouse import FactTable, Warehouse
from tillhouse.session import create_local_dataframe
from tillhouse.sources.landing import RawTables, read_input
from tillhouse.sources.scratch import materialize

# The initial load reads data that landed before this date; the second load sees all data.
FIRST_LOAD_DAY = date(2024, 7, 1)
QUARTERLY_LOAD_DAYS = (
    date(2023, 10, 1),
    date(2024, 1, 1),
    date(2024, 4, 1),
    date(2024, 7, 1),
    date(2024, 10, 1),
)


def order_item_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the supply cost, list price and unit, food and drink counts for each order ID that has items."""
    return facts.staged_item_rollup(Staging.of_folder(spark, data_dir))


def fact_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored item facts after a full build."""
    warehouse = Warehouse.in_scratch(spark)
    load_item_facts(
        warehouse, Staging.of_folder(spark, data_dir), Run("run1", full_refresh=True)
    )
    return warehouse.item_facts.read()


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored order facts after a full build of both fact tables."""
    warehouse = Warehouse.in_scratch(spark)
    load_facts(
        warehouse, Staging.of_folder(spark, data_dir), Run("run1", full_refresh=True)
    )
    return warehouse.order_facts.read()


def fact_order_items_incremental(
    spark: SparkSession, data_dir: str, first_load: date = FIRST_LOAD_DAY
) -> DataFrame:
    """Return the item facts after an initial and an incremental load. `job_id` identifies the run that wrote a row."""
    warehouse = Warehouse.in_scratch(spark)
    for run, raw in iter_backfill_runs(
        RawTables.in_folder(spark, data_dir), [first_load]
    ):
        load_item_facts(warehouse, warehouse.staging(raw), run)
    return warehouse.item_facts.read()


def fact_orders_incremental(
    spark: SparkSession, data_dir: str, first_load: date = FIRST_LOAD_DAY
) -> DataFrame:
    """Return the order facts after an initial and an incremental load of both fact tables."""
    return _run_two_loads(
        spark, RawTables.in_folder(spark, data_dir), first_load
    ).order_facts.read()


def facts_full_refresh(
    spark: SparkSession, data_dir: str, first_load: date = FIRST_LOAD_DAY
) -> DataFrame:
    """Compare monthly row counts and amounts before and after a full refresh to show what incremental loads missed."""
    raw = RawTables.in_folder(spark, data_dir)
    warehouse = _run_two_loads(spark, raw, first_load)

    def aggregate_by_month(suffix: str) -> DataFrame:
        totals = count("*").alias(f"rows_{suffix}"), F.sum("amount").alias(
            f"amount_{suffix}"
        )
        return (
            _read_stored_facts(warehouse)
            .groupBy("table_name", "order_month")
            .agg(*totals)
        )

    before = materialize(aggregate_by_month("before"))
    load_facts(warehouse, warehouse.staging(raw), Run("run3", full_refresh=True))
    return (
        before.unionByName(aggregate_by_month("after"), allowMissingColumns=True)
        .groupBy("table_name", "order_month")
        .agg(
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in ("rows_before", "rows_after")
            ),
            *(
                sum_or_zero(name).alias(name)
                for name in ("amount_before", "amount_after")
            ),
        )
    )


def facts_restart_after_stop(
    spark: SparkSession, data_dir: str, first_load: date = FIRST_LOAD_DAY
) -> DataFrame:
    """Summarize the facts by run after the second run is interrupted between the two tables and a third retries.

    The third run reopens the warehouse. The item facts are already up to date, so it loads only the orders.
    """
    raw = RawTables.in_folder(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    load_facts(warehouse, warehouse.staging(raw.landed_before(first_load)), Run("run1"))
    load_item_facts(warehouse, warehouse.staging(raw), Run("run2"))

    reopened = Warehouse(spark, warehouse.root)
    load_facts(reopened, reopened.staging(raw), Run("run3"))
    return (
        _read_stored_facts(reopened)
        .groupBy("table_name", "job_id", "order_month")
        .agg(
            count("*").alias("row_count"),
            count_distinct("key").alias("distinct_ids"),
            sum_or_zero("amount").alias("amount"),
        )
    )


def facts_late_repair(
    spark: SparkSession, data_dir: str, first_load: date = FIRST_LOAD_DAY
) -> DataFrame:
    """Summarize the facts by run after repairing the orders that two loads left missing or stale."""
    raw = RawTables.in_folder(spark, data_dir)
    run = Run("repair")
    warehouse = _run_two_loads(spark, raw, first_load)
    warehouse.run_log.record(
        run,
        [
            load.as_step()
            for load in repair_facts(warehouse, warehouse.staging(raw), run)
        ],
    )
    return (
        _read_stored_facts(warehouse, order_amount="order_items_subtotal")
        .groupBy("table_name", "job_id", "order_month")
        .agg(
            count("*").alias("row_count"),
            count_distinct("order_id").alias("order_volume"),
            sum_or_zero("amount").alias("list_sales"),
        )
    )


def facts_quarterly_backfill(
    spark: SparkSession, data_dir: str, load_days: Sequence[date] = QUARTERLY_LOAD_DAYS
) -> DataFrame:
    """Backfill one quarter at a time and report each run's watermark and rows written, replaced and stored."""
    warehouse = Warehouse.in_scratch(spark)
    report = []
    for run_number, (run, raw) in enumerate(
        iter_backfill_runs(RawTables.in_folder(spark, data_dir), load_days), start=1
    ):
        loads = load_facts(warehouse, warehouse.staging(raw), run)
        warehouse.run_log.record(run, [load.as_step() for load in loads])
        report += [
            (run_number, load.table_name, load.mark, *load.change) for load in loads
        ]
    return create_local_dataframe(
        spark,
        report,
        "run_no int, table_name string, mark timestamp_ntz, rows_written bigint, rows_replaced bigint, "
        "table_rows bigint",
    )


def menu_change_load(
    spark: SparkSession, data_dir: str, first_load: date = FIRST_LOAD_DAY
) -> DataFrame:
    """Count units by product, name, price and run when the products table is replaced between two loads."""
    raw = RawTables.in_folder(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    products_table = warehouse.raw_table("raw_products")
    product_sources = ("raw_products", "raw_products_next")
    for source_name, (run, snapshot) in zip(
        product_sources, iter_backfill_runs(raw, [first_load]), strict=True
    ):
        products_table.replace(raw[source_name])
        load_item_facts(
            warehouse,
            warehouse.staging(snapshot.replacing(raw_products=products_table.read())),
            run,
        )
    return (
        warehouse.item_facts.read()
        .groupBy("product_id", "product_name", "product_price", "job_id")
        .agg(
            count("*").alias("units"),
            F.min("ordered_at").alias("first_ordered_at"),
            F.max("ordered_at").alias("last_ordered_at"),
        )
    )


def upsert_customers(
    spark: SparkSession, data_dir: str, first_load: date = FIRST_LOAD_DAY
) -> DataFrame:
    """Return the stored customers after an initial load and one upsert of the records that landed later."""
    customers = read_input(spark, data_dir, "raw_customers")
    warehouse = Warehouse.in_scratch(spark)
    in_initial_load = col("landed_on") < lit(first_load)
    upsert_customer_batch(warehouse, customers.filter(in_initial_load), Run("run1"))
    upsert_customer_batch(warehouse, customers.filter(~in_initial_load), Run("run2"))
    return warehouse.customers.read().select("customer_id", "customer_name", "job_id")


def quarantine_and_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid raw rows, build facts that pass their checks, and return row counts by table and outcome."""
    raw = RawTables.in_folder(spark, data_dir)
    return build_clean_facts(
        Warehouse.in_scratch(spark), raw, Run("run1", full_refresh=True)
    )


def _run_two_loads(spark: SparkSession, raw: RawTables, first_load: date) -> Warehouse:
    warehouse = Warehouse.in_scratch(spark)
    for run, snapshot in iter_backfill_runs(raw, [first_load]):
        load_facts(warehouse, warehouse.staging(snapshot), run)
    return warehouse


def _read_stored_facts(
    warehouse: Warehouse, order_amount: str = "order_total"
) -> DataFrame:
    """Union both fact tables as (table_name, job_id, order_month, order_id, key, amount)."""

    def select_common_columns(table: FactTable, amount_column: str) -> DataFrame:
        return table.read().select(
            lit(table.name).alias("table_name"),
            "job_id",
            period_start("ordered_at", "month").alias("order_month"),
            "order_id",
            col(table.key).alias("key"),
            col(amount_column).alias("amount"),
        )

    return select_common_columns(warehouse.item_facts, "product_price").unionByName(
        select_common_columns(warehouse.order_facts, order_amount)
    )
