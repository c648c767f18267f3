"""Tests for the run log and its reports."""

import re
from decimal import Decimal

from tests.cafe import parse_timestamp, on
from tests.compare import assert_rows_equal, collect_rows
from tillhouse.operators import run_log
from tillhouse.plans.runs import Run, RunLog, Step
from tillhouse.sources.landing import read_input
from tillhouse.sources.schemas import RUN_LOG


def make_failed_runs(frame, start_times):
    rows = [
        (f"r{i}", start and parse_timestamp(start), "job", "error")
        for i, start in enumerate(start_times)
    ]
    runs_df = frame(
        "job_run_id string, run_started_at timestamp_ntz, job_name string, status string",
        rows,
    )
    return frame(RUN_LOG, []).unionByName(runs_df, allowMissingColumns=True)


def column(df, name):
    return [row[name] and str(row[name])[:16] for row in df.collect()]


def test_reports_use_local_time_and_sort_null_start_times_first(frame):
    log_df = make_failed_runs(
        frame,
        [
            "2024-04-06 15:45",
            "2024-01-15 13:30",
            None,
            "2024-04-06 16:15",
            "2024-10-05 16:00",
        ],
    )
    expected_in_utc_order = [
        None,
        "2024-10-06 03:00",
        "2024-04-07 02:15",
        "2024-04-07 02:45",
        "2024-01-16 00:30",
    ]

    assert (
        column(run_log.publish_history(log_df), "run_started_at_local")
        == expected_in_utc_order
    )
    assert column(run_log.load_metrics(log_df, "job"), "run_started_at_local") == [
        None,
        *sorted(expected_in_utc_order[1:], reverse=True),
    ]
    assert column(run_log.recent_runs(log_df, count=2), "job_run_id") == ["r2", "r4"]
    assert column(run_log.failed_runs(log_df), "run_started_at")[:2] == [
        None,
        "2024-10-05 16:00",
    ]


def test_average_duration_avoids_double_rounding(spark):
    duration_expr = "CASE id WHEN 0 THEN 0.004999 WHEN 30000 THEN -0.005 ELSE 0.005 END"
    log_df = spark.range(30_001).selectExpr(
        "id AS job_run_id",
        "id DIV 30000 AS job_name",
        "'pass' AS status",
        f"{duration_expr} AS run_duration_seconds",
    )
    assert_rows_equal(
        run_log.performance_summary(log_df).select("job_name", "avg_sec"),
        [(0, 0), (1, Decimal("-0.01"))],
    )


def test_record_external_appends_returned_rows_and_preserves_existing_rows(
    spark, messy_dir, tmp_path
):
    log = RunLog(spark, str(tmp_path / "log"))
    existing_df = read_input(spark, messy_dir, "job_run_log")
    log.append(existing_df)
    log.create()
    appended_df = log.record_external(
        read_input(spark, messy_dir, "external_job_reports")
    )
    assert_rows_equal(
        log.read(),
        collect_rows(existing_df.unionByName(appended_df, allowMissingColumns=True)),
    )


def test_fully_pruned_log_accepts_new_runs_and_can_be_cleared(spark, frame, tmp_path):
    log = RunLog(spark, str(tmp_path / "log"))
    log.append(
        make_failed_runs(frame, ["2024-01-15 13:30", "2024-10-02 23:59:59.999999"])
    )
    log.prune(as_of=on("2025-01-01"))
    assert log.count() == 0

    log.record(Run("today"), [Step("marts", "time_spine", row_count=7)])
    log.prune()
    assert_rows_equal(
        log.read().select("job_run_id", "target_rows"), [("today_time_spine_1", 7)]
    )
    log.clear()
    assert (log.exists(), log.count()) == (True, 0)
