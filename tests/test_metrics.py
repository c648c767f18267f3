"""Tests for metric queries, the time spine and approximate order volumes."""

from decimal import Decimal

import pytest

from tests.cafe import on
from tests.compare import assert_rows_equal, connect_duckdb, collect_rows
from tillhouse.operators.facts import staged_order_facts
from tillhouse.operators.metrics import metric_query
from tillhouse.operators.staging import Staging
from tillhouse.queries.metrics import (
    approx_order_volume,
    daily_metrics_on_spine,
    metrics_with_filter,
)
from tillhouse.queries.metrics_sql import EXACT_VOLUMES


@pytest.fixture(scope="module")
def orders(spark, clean_dir):
    return staged_order_facts(Staging.of_folder(spark, clean_dir))


def test_ungrouped_metric_query_returns_one_row(orders):
    assert_rows_equal(
        metric_query(orders), [(Decimal("36.55"), 3, Decimal("3.58"), Decimal("32.97"))]
    )


def test_metric_query_supports_selection_grouping_and_filtering(orders):
    result = metric_query(
        orders,
        ["profit_margin"],
        by=["store_id"],
        grain="quarter",
        where="customer_id = 'c1'",
    )
    assert result.columns == ["store_id", "period_start", "profit_margin"]
    assert_rows_equal(
        result,
        [
            ("s1", on("2024-04-01"), Decimal("24.49")),
            ("s1", on("2024-07-01"), Decimal("0.00")),
        ],
    )


def test_metrics_with_filter_returns_saved_query_results(spark, clean_dir):
    first_order_metrics = (Decimal("28.07"), 1, Decimal("3.58"), Decimal("24.49"))
    groups = [
        ("large", None, None, "s1", on("2024-06-24")),
        ("food", None, "c1", None, on("2024-04-01")),
    ]
    assert_rows_equal(
        metrics_with_filter(spark, clean_dir),
        [(*group, *first_order_metrics) for group in groups],
    )


def test_metric_query_raises_on_unknown_metric(orders):
    with pytest.raises(ValueError, match="unknown metric 'tips'"):
        metric_query(orders, ["tips"])


def test_daily_metrics_are_sorted_and_null_on_days_without_orders(spark, clean_dir):
    assert collect_rows(
        daily_metrics_on_spine(spark, clean_dir, on("2024-09-01"), on("2024-09-04"))
    ) == [
        (on("2024-09-01"), Decimal("8.48"), 1),
        (on("2024-09-02"), None, None),
        (on("2024-09-03"), Decimal("0.00"), 1),
        (on("2024-09-04"), None, None),
    ]


def test_approx_order_volume_is_within_tolerance(spark, large_sample_dir, messy_dir):
    for data_dir in (large_sample_dir, messy_dir):
        exact = {
            row[:4]: row[4:]
            for row in connect_duckdb(data_dir).execute(EXACT_VOLUMES).fetchall()
        }
        estimated = {
            row[:4]: row[4:]
            for row in collect_rows(approx_order_volume(spark, data_dir))
        }
        assert estimated.keys() == exact.keys()
        for group, counts in exact.items():
            assert estimated[group] == pytest.approx(counts, rel=0.03, abs=1)
