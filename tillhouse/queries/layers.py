"""Queries that refresh the whole warehouse or run a single layer."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.operators.staging import Staging
from tillhouse.plans import layers
from tillhouse.plans.fact_loads import iter_backfill_runs
from tillhouse.plans.runs import BUILD, Run, Step, build_step_report
from tillhouse.plans.warehouse import Warehouse
from tillhouse.queries.facts import FIRST_LOAD_DAY
from tillhouse.session import create_local_dataframe
from tillhouse.sources.landing import RawTables, read_input


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh an empty warehouse and report the steps, stopping after the first layer that fails a check."""
    steps = layers.refresh(
        Warehouse.in_scratch(spark), RawTables.in_folder(spark, data_dir), Run("run1")
    )
    return build_step_report(spark, steps)


def warehouse_refresh_warn_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial and an incremental refresh with warn-only checks and report the non-control steps."""
    warehouse = Warehouse.in_scratch(spark)
    reports = []
    for run, raw_tables in iter_backfill_runs(
        RawTables.in_folder(spark, data_dir), [FIRST_LOAD_DAY], warn_only=True
    ):
        steps = [
            step
            for step in layers.refresh(warehouse, raw_tables, run)
            if step.layer != "control"
        ]
        reports.append(
            build_step_report(spark, steps).select(
                lit(run.invocation_id).alias("invocation_id"), "*"
            )
        )
    return reduce(DataFrame.unionByName, reports)


def control_layer_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the control layer on an existing run log and return check results with log and history row counts."""
    warehouse = Warehouse.in_scratch(spark)
    warehouse.run_log.append(read_input(spark, data_dir, "job_run_log"))
    log_step, history_step, *check_steps = layers.run_control_layer(warehouse, Run())
    row_counts = {
        "log_rows": lit(log_step.row_count).cast("bigint"),
        "history_rows": lit(history_step.row_count).cast("bigint"),
    }
    return (
        _build_check_report(spark, check_steps)
        .drop("table_name", "table_rows")
        .withColumns(row_counts)
    )


def staging_layer_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the six staging views and return their check results."""
    return _build_check_report(
        spark, layers.run_staging_layer(Staging.of_folder(spark, data_dir), Run())
    ).drop("table_rows")


def marts_layer_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact tables in an empty warehouse and return the mart check results."""
    steps = layers.run_marts_layer(
        Warehouse.in_scratch(spark), Staging.of_folder(spark, data_dir), Run("run1")
    )
    return _build_check_report(spark, steps)


def _build_check_report(spark: SparkSession, steps: Iterable[Step]) -> DataFrame:
    return create_local_dataframe(
        spark,
        [
            (
                step.table_name,
                step.step,
                step.column_name,
                step.row_count,
                step.status,
                step.table_rows,
            )
            for step in steps
            if step.step != BUILD
        ],
        "table_name string, check_kind string, column_name string, failures bigint, status string, table_rows bigint",
    )
