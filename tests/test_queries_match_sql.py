"""Tests that queries expressible in SQL match their reference SQL."""

import pytest

from tests.compare import assert_matches_sql
from tillhouse.queries import (
    facts,
    hybrid,
    layers,
    layers_sql,
    metrics,
    staging,
)

# Generated data uses the default settings. Messy data disables automatic broadcast joins to simulate large tables.
TABLE_SETTINGS = {
    "sample_dir": {},
    "messy_dir": {"spark.sql.autoBroadcastJoinThreshold": "-1"},
}


def test_refresh_of_clean_tables_matches_reference_sql(spark, clean_dir):
    assert_matches_sql(
        layers.warehouse_refresh(spark, clean_dir), layers_sql.REFRESH_STEPS, clean_dir
    )
