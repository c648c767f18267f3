"""Build clean facts from dirty raw tables by quarantining the rows that would fail a data quality check."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillhouse.operators.screening import (
    get_valid_rows,
    get_rejected_rows,
    validate_items,
    validate_orders,
    validate_products,
)
from tillhouse.plans.fact_loads import load_facts
from tillhouse.plans.layers import check_marts
from tillhouse.plans.runs import Run
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import run_concurrently, create_local_dataframe
from tillhouse.sources.landing import RawTables
from tillhouse.sources.scratch import materialize, scratch_scope


def build_clean_facts(warehouse: Warehouse, raw: RawTables, run: Run) -> DataFrame:
    """Quarantine invalid orders, items and products, load facts from the valid rows, and verify that checks pass.

    Returns the `row_count` per `table_name` and `outcome`; the fact tables' outcome is 'built'.
    """
    with scratch_scope() as keep:
        return keep(_validate_and_build(warehouse, raw, run))


def _validate_and_build(warehouse: Warehouse, raw: RawTables, run: Run) -> DataFrame:
    spark = warehouse.spark

    def validate_sales_tables() -> dict[str, DataFrame]:
        orders = materialize(validate_orders(raw["raw_orders"], raw["raw_customers"]))
        return {
            "raw_orders": orders,
            "raw_items": materialize(
                validate_items(raw["raw_items"], get_valid_rows(orders))
            ),
        }

    def validate_product_table() -> dict[str, DataFrame]:
        return {"raw_products": materialize(validate_products(raw["raw_products"]))}

    sales, products = run_concurrently(
        spark, [validate_sales_tables, validate_product_table]
    )
    validated = sales | products
    staging = warehouse.staging(
        raw.replacing(**{name: get_valid_rows(df) for name, df in validated.items()})
    )
    quarantine_tasks = [
        partial(warehouse.quarantine(name).replace, get_rejected_rows(df))
        for name, df in validated.items()
    ]
    loads, *_ = run_concurrently(
        spark, [partial(load_facts, warehouse, staging, run), *quarantine_tasks]
    )

    check_steps = check_marts(warehouse, staging, run)
    warehouse.run_log.record(run, [*(load.as_step() for load in loads), *check_steps])
    if failed := [
        f"{step.step} on {step.table_name}.{step.column_name}"
        for step in check_steps
        if step.status == "fail"
    ]:
        raise RuntimeError(
            f"facts built from screened rows still fail: {', '.join(failed)}"
        )

    fact_counts = [(load.table_name, "built", load.change.table_rows) for load in loads]
    counts = [
        df.groupBy(lit(name).alias("table_name"), "outcome").agg(
            F.sum("row_count").alias("row_count")
        )
        for name, df in validated.items()
    ]
    counts.append(
        create_local_dataframe(
            spark, fact_counts, "table_name string, outcome string, row_count bigint"
        )
    )
    return reduce(DataFrame.unionByName, counts)
