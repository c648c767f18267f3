"""The warehouse's four layers, their data quality checks, and the refresh that runs them in order."""

import time
from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.operators.checks import (
    Check,
    Expression,
    NotNull,
    Relationship,
    Textual,
    Unique,
    run_checks,
)
from tillhouse.operators.metrics import time_spine
from tillhouse.operators.run_log import HISTORY_VIEW
from tillhouse.operators.staging import Staging
from tillhouse.plans.fact_loads import load_facts
from tillhouse.plans.runs import Run, Step
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import run_concurrently, write_and_count
from tillhouse.sources.landing import RawTables
from tillhouse.sources.schemas import RAW_TABLES
from tillhouse.sources.tables import Table

LAYERS = ("control", "seed", "staging", "marts")

ORDER_BALANCE_CHECK = Expression(
    "stg_orders", "order_total", "order_total - tax_paid = subtotal"
)
ORDER_CUSTOMER_FK_CHECK = Relationship(
    "stg_orders", "customer_id", "stg_customer", "customer_id"
)
ITEM_ORDER_FK_CHECK = Relationship(
    "stg_order_items", "order_id", "stg_orders", "order_id"
)

CONTROL_CHECKS = (
    Unique("job_run_log", "job_run_id"),
    NotNull("job_run_log", "job_run_id"),
    NotNull("job_run_log", "run_started_at"),
)
STAGING_CHECKS = (
    Unique("stg_customer", "customer_id"),
    NotNull("stg_customer", "customer_id"),
    Textual("stg_customer", "customer_name"),
    Unique("stg_orders", "order_id"),
    NotNull("stg_orders", "order_id"),
    NotNull("stg_orders", "ordered_at"),
    ORDER_CUSTOMER_FK_CHECK,
    ORDER_BALANCE_CHECK,
    Unique("stg_order_items", "order_item_id"),
    NotNull("stg_order_items", "order_item_id"),
    NotNull("stg_order_items", "order_id"),
    ITEM_ORDER_FK_CHECK,
    Unique("stg_products", "product_id"),
    NotNull("stg_products", "product_id"),
    Textual("stg_products", "product_name"),
    Unique("stg_stores", "store_id"),
    NotNull("stg_stores", "store_id"),
    NotNull("stg_stores", "location_tax_rate"),
    NotNull("stg_stores", "store_opened_date"),
    Textual("stg_stores", "store_location"),
    Unique("stg_supplies", "supply_uuid"),
    NotNull("stg_supplies", "supply_uuid"),
)
MART_CHECKS = (
    Unique("fact_order_items", "order_item_id"),
    NotNull("fact_order_items", "order_item_id"),
    Relationship("fact_order_items", "order_id", "fact_orders", "order_id"),
    Unique("fact_orders", "order_id"),
    NotNull("fact_orders", "order_id"),
    Relationship("fact_orders", "customer_id", "stg_customer", "customer_id"),
)


def refresh(
    warehouse: Warehouse,
    source: RawTables | None,
    run: Run,
    layers: Collection[str] = LAYERS,
) -> list[Step]:
    """Run the selected layers in order, stop after the first that fails a check, and log every step.

    The seed layer copies `source` into the raw tables; without a source, the existing raw tables are used.
    An exception is logged against its layer and re-raised.
    """
    if unknown := set(layers) - set(LAYERS):
        raise ValueError(
            f"unknown layers {sorted(unknown)}; expected some of {', '.join(LAYERS)}"
        )
    actions = {
        "control": lambda: run_control_layer(warehouse, run),
        "seed": lambda: run_seed_layer(warehouse, source) if source else [],
        "staging": lambda: run_staging_layer(warehouse.staging(), run),
        "marts": lambda: run_marts_layer(warehouse, warehouse.staging(), run),
    }
    steps: list[Step] = []
    try:
        for layer in LAYERS:
            if layer in layers and not has_failed_check(steps):
                steps += actions[layer]()
    except Exception as error:
        steps.append(Step(layer, layer, status="error", message=str(error)))
        raise
    finally:
        warehouse.run_log.record(run, steps)
        warehouse.run_log.publish_history()
    return steps


def has_failed_check(steps: Sequence[Step]) -> bool:
    """Return whether any check in `steps` failed. Warnings do not count as failures."""
    return any(step.status == "fail" for step in steps)


def run_control_layer(warehouse: Warehouse, run: Run) -> list[Step]:
    """Create the run log if it does not exist, publish its history view and run its checks. Existing rows are kept."""
    log = warehouse.run_log
    log.create()
    history = log.publish_history()
    check_task = partial(
        check_layer, "control", {"job_run_log": log.read()}, CONTROL_CHECKS, run
    )
    check_steps, history_count = run_concurrently(
        warehouse.spark, [check_task, history.count]
    )
    return [
        Step(
            "control",
            "job_run_log",
            row_count=check_steps[0].table_rows,
            materialization="table",
        ),
        Step("control", HISTORY_VIEW, row_count=history_count, materialization="view"),
        *check_steps,
    ]


def run_seed_layer(warehouse: Warehouse, source: RawTables) -> list[Step]:
    """Overwrite the six stored raw tables with the data in `source`."""
    tasks = [
        partial(_write_table, "seed", name, warehouse.raw_table(name), source[name])
        for name in RAW_TABLES
    ]
    return run_concurrently(warehouse.spark, tasks)


def run_staging_layer(staging: Staging, run: Run) -> list[Step]:
    """Publish the six staging views and check them. Row counts come from the same scans as the checks."""
    views = staging.publish()
    check_steps = check_layer("staging", views, STAGING_CHECKS, run)
    counts = {step.table_name: step.table_rows for step in check_steps}
    return [
        *(
            Step("staging", name, row_count=counts[name], materialization="view")
            for name in views
        ),
        *check_steps,
    ]


def run_marts_layer(warehouse: Warehouse, staging: Staging, run: Run) -> list[Step]:
    """Load both fact tables and the time spine, then check the facts. A failed check does not roll back the load."""
    return [
        *build_marts(warehouse, staging, run),
        *check_marts(warehouse, staging, run),
    ]


def build_marts(warehouse: Warehouse, staging: Staging, run: Run) -> list[Step]:
    """Load both fact tables and the time spine."""
    spine_task = partial(
        _write_table,
        "marts",
        "time_spine",
        warehouse.time_spine,
        time_spine(warehouse.spark),
    )
    loads, spine_step = run_concurrently(
        warehouse.spark, [partial(load_facts, warehouse, staging, run), spine_task]
    )
    return [*(load.as_step() for load in loads), spine_step]


def check_marts(warehouse: Warehouse, staging: Staging, run: Run) -> list[Step]:
    """Run the six checks on the stored fact tables."""
    fact_tables = {
        table.name: table.read()
        for table in (warehouse.item_facts, warehouse.order_facts)
    }
    return check_layer(
        "marts", {**fact_tables, "stg_customer": staging.customers}, MART_CHECKS, run
    )


def check_layer(
    layer: str, tables: Mapping[str, DataFrame], checks: Sequence[Check], run: Run
) -> list[Step]:
    """Run checks as one Spark query and return a step for each. Elapsed time is split evenly across the steps."""
    started = time.monotonic()
    results = run_checks(tables, checks, "warn" if run.warn_only else "fail").collect()
    seconds = (time.monotonic() - started) / len(results)
    return [
        Step(
            layer,
            result.table_name,
            result.check_kind,
            result.column_name,
            result.status,
            row_count=result.failures,
            table_rows=result.table_rows,
            seconds=seconds,
            message=f"{result.failures} failures in {result.table_rows} rows",
        )
        for result in results
    ]


def _write_table(layer: str, name: str, table: Table, rows: DataFrame) -> Step:
    started = time.monotonic()
    count = write_and_count(table.replace, rows)
    return Step(
        layer,
        name,
        row_count=count,
        rows_written=count,
        materialization="table",
        seconds=time.monotonic() - started,
        message=f"wrote {count} rows",
    )
