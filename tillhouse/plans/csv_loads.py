"""Load CSV files into the warehouse's raw tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tillhouse.operators.csv_records import validate_files, parse_records, cast_records
from tillhouse.plans.runs import Run, Step
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import run_concurrently
from tillhouse.sources.schemas import RAW_TABLES


def load_csv_files(
    warehouse: Warehouse,
    lines: DataFrame,
    run: Run,
    *,
    enabled: bool = False,
    tables: Sequence[str] = RAW_TABLES,
) -> DataFrame:
    """Overwrite each of `tables` with the records from its valid files, and write and return a per-file report.

    A single invalid line rejects the whole file. Overwriting makes retries idempotent but is destructive,
    so unless `enabled` is set this is a dry run: files are validated and nothing is written.
    """
    excluded_tables = [name for name in RAW_TABLES if name not in tables]
    lines = lines.filter(~col("table_name").isin(excluded_tables))
    validation_results = validate_files(lines, tables)
    if not enabled:
        return validation_results.withColumn("rows_loaded", lit(0).cast("bigint"))

    warehouse.csv_report.replace(validation_results)
    report = warehouse.csv_report.read()
    rejected_files = report.filter(col("status") == "error")
    valid_records = parse_records(
        lines.join(rejected_files, ["file_name", "table_name"], "left_anti")
    )

    def load_table(name: str) -> None:
        typed_records = cast_records(valid_records, name).withColumn(
            "landed_on", lit(run.started_at.date())
        )
        warehouse.raw_table(name, with_file_name=True).replace(typed_records)

    run_concurrently(warehouse.spark, [partial(load_table, name) for name in tables])
    return report


def log_csv_load(warehouse: Warehouse, report: DataFrame, run: Run) -> None:
    """Log a step for each raw table in the `load_csv_files` report, with status 'warn' if it had rejected files."""
    table_stats = (
        report.filter(col("table_name").isin(*RAW_TABLES))
        .groupBy("table_name")
        .agg(F.sum("rows_loaded"), count("*"), count_if(col("status") == "error"))
    )
    steps = [
        Step(
            "seed",
            name,
            status="warn" if rejected_count else "success",
            row_count=row_count,
            rows_written=row_count,
            materialization="table",
            message=f"rejected {rejected_count} of {file_count} files",
        )
        for name, row_count, file_count, rejected_count in table_stats.collect()
    ]
    warehouse.run_log.record(run, steps)
