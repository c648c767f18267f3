"""Tests for the warehouse refresh, its output tables and its run log entries."""

import pytest
from pyspark.errors import AnalysisException

from tests.cafe import on
from tillhouse.plans.layers import (
    CONTROL_CHECKS,
    MART_CHECKS,
    STAGING_CHECKS,
    has_failed_check,
    refresh,
    run_seed_layer,
)
from tillhouse.plans.runs import Run
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.landing import RawTables
from tillhouse.sources.schemas import INPUT_SCHEMAS, RAW_TABLES
from tillhouse.sources.tables import Table


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def test_layers_declare_expected_number_of_checks():
    assert [
        len(set(checks)) for checks in (CONTROL_CHECKS, STAGING_CHECKS, MART_CHECKS)
    ] == [3, 22, 6]


def test_failed_staging_check_skips_marts(spark, warehouse, messy_dir):
    steps = refresh(warehouse, RawTables.in_folder(spark, messy_dir), Run())
    assert has_failed_check(steps)
    assert {step.layer for step in steps} == {"control", "seed", "staging"}
    assert not warehouse.item_facts.exists()
    log_rows = warehouse.run_log.read().collect()
    assert len(log_rows) == len(steps)
    assert all(bool(row.error_message) == (row.status == "fail") for row in log_rows)


@pytest.mark.parametrize("day", ["1900-01-01", "2999-01-01"])
def test_seed_layer_counts_rows_during_write(
    spark, warehouse, messy_dir, frame, monkeypatch, day
):
    landed_tables = RawTables.in_folder(spark, messy_dir).landed_before(on(day))
    source = landed_tables.replacing(raw_stores=frame(INPUT_SCHEMAS["raw_stores"], []))
    monkeypatch.setattr(
        Table, "count", lambda table: pytest.fail(f"{table.path} was read again")
    )
    row_counts = {
        step.table_name: step.row_count for step in run_seed_layer(warehouse, source)
    }
    assert row_counts == {
        name: warehouse.raw_table(name).read().count() for name in RAW_TABLES
    }


def test_refresh_logs_and_reraises_errors(spark, warehouse, tmp_path):
    with pytest.raises(AnalysisException):
        refresh(
            warehouse,
            RawTables.in_folder(spark, str(tmp_path / "missing")),
            Run(),
            layers=["seed", "marts"],
        )
    (log_row,) = warehouse.run_log.read().collect()
    assert (log_row.job_name, log_row.status) == ("seed", "error")
    assert "raw_customers" in log_row.error_message


def test_refresh_raises_on_missing_raw_tables(warehouse):
    with pytest.raises(FileNotFoundError, match="no table at"):
        refresh(warehouse, None, Run(full_refresh=True), layers=["marts"])
    assert not warehouse.item_facts.exists()


def test_refresh_raises_on_unknown_layer(warehouse):
    with pytest.raises(ValueError, match="unknown layers"):
        refresh(warehouse, None, Run(), layers=["gold"])
