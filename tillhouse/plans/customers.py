"""Incremental updates to the customers table."""

from pyspark.sql import DataFrame

from tillhouse.operators.facts import with_audit_columns
from tillhouse.operators.staging import stage_customers
from tillhouse.plans.runs import Run
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.tables import WriteResult


def upsert_customer_batch(
    warehouse: Warehouse, raw_customers: DataFrame, run: Run
) -> WriteResult:
    """Upsert a batch of raw customers by `customer_id`. Audit columns on other rows are left unchanged."""
    batch = with_audit_columns(
        stage_customers(raw_customers, "landed_on"), run.invocation_id, run.started_at
    )
    return warehouse.customers.upsert(batch, "customer_id")
