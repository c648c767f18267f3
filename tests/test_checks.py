"""Tests for data quality checks, run individually and as a suite."""

from decimal import Decimal

import pytest

from tests.compare import assert_rows_equal
from tillhouse.operators.checks import (
    Expression,
    NotNull,
    Relationship,
    Textual,
    Unique,
    run_checks,
)
from tillhouse.sources.scratch import materialize

SCHEMA = "id string, parent string, total decimal(4,2), tax decimal(4,2), subtotal decimal(4,2)"
EXPECTED_FAILURE_COUNTS = {
    Unique("child", "id"): 1,
    Unique("child", "parent"): 1,
    NotNull("child", "id"): 2,
    NotNull("child", "total"): 0,
    Relationship("child", "parent", "parents", "id"): 3,
    Expression("child", "total", "total - tax = subtotal"): 1,
    Textual("child", "id"): 0,
    Textual("child", "tax"): 1,
}


@pytest.fixture
def tables(frame):
    valid_amounts = Decimal("0.30"), Decimal("0.10"), Decimal("0.20")
    child_rows = [
        ("a", "p", *valid_amounts),
        ("a", "z", Decimal("1.00"), Decimal("0.10"), Decimal("0.89")),
        ("A", "z", Decimal("1.00"), None, Decimal("0.90")),
        (None, None, *valid_amounts),
        (None, "", *valid_amounts),
    ]
    return {
        "child": frame(SCHEMA, child_rows),
        "parents": frame("id string", [("p",), ("p",), (None,)]),
    }


@pytest.mark.parametrize("check", EXPECTED_FAILURE_COUNTS, ids=str)
def test_check_returns_one_row_per_violation(tables, check):
    assert check.violations(tables).count() == EXPECTED_FAILURE_COUNTS[check]


def test_suite_failure_counts_match_individual_checks(tables):
    expected = [
        ("child", check.kind, check.column, failures, "warn" if failures else "pass", 5)
        for check, failures in EXPECTED_FAILURE_COUNTS.items()
    ]
    assert_rows_equal(
        run_checks(tables, list(EXPECTED_FAILURE_COUNTS), failed_status="warn"),
        expected,
    )


def test_row_checks_run_without_uniqueness_check(tables):
    assert_rows_equal(
        run_checks(tables, [NotNull("parents", "id")]),
        [("parents", "not_null", "id", 1, "fail", 3)],
    )


def test_empty_table_fails_only_type_checks(tables, frame):
    results = run_checks(
        {**tables, "child": frame(SCHEMA, [])}, list(EXPECTED_FAILURE_COUNTS)
    ).collect()
    assert len(results) == len(EXPECTED_FAILURE_COUNTS)
    assert [
        (row.check_kind, row.column_name) for row in results if row.status != "pass"
    ] == [("textual", "tax")]


def test_textual_check_raises_on_missing_column(tables):
    with pytest.raises(ValueError, match="no column 'name'"):
        Textual("child", "name").violations(tables)


def test_unique_check_prefilters_strings_by_hash_and_counts_exactly(spark, monkeypatch):
    monkeypatch.setattr("tillhouse.operators.joins._SIEVE_ADDRESS_BITS", 1)
    ids_df = spark.range(1100).selectExpr(
        "IF(id % 100 = 0, NULL, string(id % 1000)) AS id"
    )
    report_df = run_checks({"ids": ids_df}, [Unique("ids", "id")])
    assert "sieve_word" in report_df._jdf.queryExecution().executedPlan().toString()
    assert_rows_equal(report_df, [("ids", "unique", "id", 99, "fail", 1100)])


def test_child_table_and_parent_keys_are_each_scanned_once(tables, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    materialized = {
        "child": materialize(tables["child"]),
        "parents": materialize(tables["parents"].toDF("key")),
    }
    checks = [
        NotNull("child", "id"),
        Relationship("child", "parent", "parents", "key"),
        Unique("parents", "key"),
    ]
    report_df = run_checks(materialized, checks)
    assert_rows_equal(
        report_df.collect(),
        [
            ("child", "not_null", "id", 2, "fail", 5),
            ("child", "relationships", "parent", 3, "fail", 5),
            ("parents", "unique", "key", 1, "fail", 3),
        ],
    )
    plan = (
        report_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    # The third scan only counts the parent table's rows and reads no columns.
    assert [
        plan.count(f"FileScan parquet [{prefix}") for prefix in ("id#", "key#", "]", "")
    ] == [1, 1, 1, 3]


@pytest.mark.parametrize(
    ("parents", "orphans", "repeats"),
    [([], 4, 0), ([None, None], 4, 0), (["z", "z", ""], 1, 1)],
)
def test_two_relationships_count_rows_once_with_edge_case_parent_keys(
    tables, frame, parents, orphans, repeats
):
    checks = [
        Relationship("child", "parent", "parents", "id"),
        Relationship("child", "id", "parents", "id"),
        NotNull("child", "parent"),
        Unique("parents", "id"),
    ]
    report_df = run_checks(
        {**tables, "parents": frame("id string", zip(parents))}, checks
    )
    assert_rows_equal(
        report_df.drop("table_name", "status"),
        [
            ("relationships", "parent", orphans, 5),
            ("relationships", "id", 3, 5),
            ("not_null", "parent", 1, 5),
            ("unique", "id", repeats, len(parents)),
        ],
    )
