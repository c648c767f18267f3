"""Run log entries and reports. The log has one row per executed step, with UTC timestamps."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    count_if,
    desc,
    desc_nulls_first,
    explode,
    expr,
    lit,
    nullif,
    percentile_approx,
    posexplode,
    replace,
    row_number,
    substring_index,
    upper,
    uuid,
    when,
    zeroifnull,
)

from tillhouse.functions.dates import (
    format_compact_timestamp,
    period_start,
    utc_to_local,
    timestamp_ntz_literal,
)
from tillhouse.operators.facts import count_rows_per_order
from tillhouse.operators.metrics import time_spine
from tillhouse.operators.staging import VIEW_SOURCES, Staging
from tillhouse.sources import views

# Time zone used to display start times in the run history.
LOCAL_ZONE = "Australia/Sydney"
DEFAULT_TARGET = "dev"
HISTORY_VIEW = "job_run_history"

# Status values. Failed warehouse steps report 'fail' or 'error'; external jobs report 'failure'.
SUCCESS_STATUSES = ("success", "pass")
STEP_FAILURE_STATUSES = ("fail", "error")
FAILURE_STATUSES = ("fail", "error", "failure")
ERROR_MESSAGE_STATUSES = ("error", "fail", "warn")


def is_success() -> Column:
    """Return whether a logged step succeeded, or null for a null status."""
    return col("status").isin(*SUCCESS_STATUSES)


def is_failure() -> Column:
    """Return whether a logged step failed, or null for a null status. A warning is neither success nor failure."""
    return col("status").isin(*FAILURE_STATUSES)


def explode_run_steps(runs: DataFrame) -> DataFrame:
    """Explode each run's `results` into one row per step, with a one-based `position` and the run's columns."""
    steps = runs.select("*", posexplode("results").alias("position", "step")).drop(
        "results"
    )
    return (
        steps.withColumn("position", col("position") + 1)
        .select("*", "step.*")
        .drop("step")
    )


def _destination() -> Column:
    relation = col("relation_name")
    return when(relation != "", replace(relation, lit('"'))).otherwise(col("job_name"))


def _built_table_name() -> Column:
    """Return the unqualified name of the relation a step built, or null for checks and failed steps."""
    is_built = (col("status") == "success") & col("resource_type").isin("model", "seed")
    return when(is_built, substring_index(_destination(), ".", -1))


def build_step_entries(
    steps: DataFrame, row_counts: DataFrame, logged_at: datetime
) -> DataFrame:
    """Build log entries from `explode_run_steps` output. `row_counts` holds the `row_count` per `table_name`."""
    message = coalesce("message", lit(""))
    is_error = col("status").isin(*ERROR_MESSAGE_STATUSES).eqNullSafe(True)
    return steps.join(
        row_counts, _built_table_name() == col("table_name"), "left"
    ).select(
        concat_ws(
            "_", "invocation_id", coalesce("job_name", lit("")), "position"
        ).alias("job_run_id"),
        "run_started_at",
        timestamp_ntz_literal(logged_at).alias("run_completed_at"),
        "job_name",
        col("resource_type").alias("job_type"),
        "status",
        when(is_error, message).alias("error_message"),
        when(~is_error, message).alias("adapter_response"),
        "rows_affected",
        col("row_count").alias("target_rows"),
        col("execution_time").alias("run_duration_seconds"),
        "invocation_id",
        "target_name",
        _destination().alias("destination_table"),
        coalesce(nullif("materialization", lit("")), "resource_type").alias(
            "materialization_type"
        ),
        "is_full_refresh",
        "source_file_path",
    )


def build_external_entries(
    reports: DataFrame, target_name: str = DEFAULT_TARGET
) -> DataFrame:
    """Build log entries from external job reports, generating an invocation id where one is missing."""
    return reports.withColumn(
        "invocation_id", coalesce("invocation_id", uuid())
    ).select(
        concat_ws(
            "_", "invocation_id", "job_name", format_compact_timestamp("reported_at")
        ).alias("job_run_id"),
        col("reported_at").alias("run_started_at"),
        col("reported_at").alias("run_completed_at"),
        "job_name",
        lit("external").alias("job_type"),
        "status",
        "error_message",
        col("run_duration").alias("run_duration_seconds"),
        "invocation_id",
        lit(target_name).alias("target_name"),
    )


def relation_row_counts(staging: Staging) -> DataFrame:
    """Compute the `row_count` each of the 15 relations would have after a full build, without building them."""

    def count_rows(
        df: DataFrame, count: Column, table_names: Sequence[str]
    ) -> DataFrame:
        totals = df.agg(zeroifnull(count).alias("row_count"))
        return totals.select(
            explode(lit(list(table_names))).alias("table_name"), "row_count"
        )

    relations_by_source = {
        source: [source, view] for view, source in VIEW_SOURCES.items()
    }
    relations_by_source["raw_orders"].append("fact_orders")
    item_counts = (
        staging.items.join(staging.products, "product_id", "left")
        .groupBy("order_id")
        .count()
    )
    joined_counts = item_counts.join(count_rows_per_order(staging.orders), "order_id")
    counts = [
        *(
            count_rows(staging.raw[source], F.count("*"), names)
            for source, names in relations_by_source.items()
        ),
        count_rows(
            joined_counts, F.sum(col("count") * col("copies")), ["fact_order_items"]
        ),
        count_rows(
            time_spine(joined_counts.sparkSession), F.count("*"), ["time_spine"]
        ),
    ]
    return reduce(DataFrame.unionByName, counts)


def count_successful_builds(steps: DataFrame, row_counts: DataFrame) -> DataFrame:
    """Add each relation's number of successful builds to `row_counts`, given `explode_run_steps` output."""
    builds = steps.groupBy(_built_table_name().alias("table_name")).count()
    return row_counts.join(builds, "table_name", "left").select(
        "table_name", "row_count", zeroifnull("count").alias("successful_steps")
    )


def filter_logged_steps(log: DataFrame) -> DataFrame:
    """Return the log entries included in reports: those with a non-null `job_run_id`."""
    return log.filter(col("job_run_id").isNotNull())


def load_strategy() -> Column:
    """Return the load strategy label for a logged step. The first matching condition takes precedence."""
    materialization = col("materialization_type")
    return (
        when(col("job_type") == "seed", "FULL LOAD (SEED)")
        .when(col("is_full_refresh"), "FULL REFRESH")
        .when(materialization == "incremental", "INCREMENTAL LOAD")
        .when(materialization == "table", "FULL LOAD (TABLE)")
        .when(materialization == "view", "VIEW (VIRTUAL)")
        .otherwise(upper(materialization))
    )


def _history_columns(time_zone: str) -> list[Column | str]:
    return [
        "job_run_id",
        utc_to_local("run_started_at", time_zone).alias("run_started_at_local"),
        "job_name",
        "job_type",
        "status",
        col("rows_affected").alias("incremental_output"),
        col("target_rows").alias("total_output"),
        load_strategy().alias("load_strategy"),
        "destination_table",
        "adapter_response",
        "error_message",
        col("run_duration_seconds").alias("duration"),
        "invocation_id",
    ]


def _latest_first_ordering(time_column: str = "run_started_at") -> list[Column]:
    # Besides breaking ties, the id lets the sort spread a run with many steps across tasks, avoiding skew.
    return [desc_nulls_first(time_column), asc("job_run_id")]


def history(log: DataFrame, time_zone: str = LOCAL_ZONE) -> DataFrame:
    """Return a human-readable run history with local start times and load strategies, latest UTC start first."""
    return (
        filter_logged_steps(log)
        .orderBy(*_latest_first_ordering())
        .select(*_history_columns(time_zone))
    )


def publish_history(log: DataFrame, time_zone: str = LOCAL_ZONE) -> DataFrame:
    """Register the run history as the Spark SQL view `job_run_history` and return it."""
    views.publish(HISTORY_VIEW, lambda: history(log, time_zone))
    return log.sparkSession.table(HISTORY_VIEW)


def recent_runs(
    log: DataFrame, count: int = 10, time_zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return the latest `count` history rows with their `rank`. Only those rows are moved to a single partition."""
    order_by = [
        *_latest_first_ordering(),
        asc_nulls_last("status"),
        asc_nulls_last("job_name"),
    ]
    latest = filter_logged_steps(log).orderBy(*order_by).limit(count)
    return latest.select(
        row_number().over(Window.orderBy(*order_by)).alias("rank"),
        *_history_columns(time_zone),
    )


def load_metrics(
    log: DataFrame, job_name: str, time_zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return the load strategy, rows written and total rows for each run of a job, latest local time first."""
    runs = (
        filter_logged_steps(log)
        .filter(col("job_name") == job_name)
        .select(*_history_columns(time_zone))
    )
    return runs.orderBy(*_latest_first_ordering("run_started_at_local")).select(
        "job_name",
        "run_started_at_local",
        "load_strategy",
        "incremental_output",
        "total_output",
    )


def failed_runs(
    log: DataFrame, statuses: Sequence[str] = STEP_FAILURE_STATUSES
) -> DataFrame:
    """Return the job name, error message and start time of each step with a status in `statuses`, latest first."""
    failed = filter_logged_steps(log).filter(col("status").isin(*statuses))
    return failed.orderBy(*_latest_first_ordering()).select(
        "job_name", "error_message", "run_started_at"
    )


def status_flags(log: DataFrame) -> DataFrame:
    """Return each step's UTC run date with 0/1 success and failure flags for dashboard aggregation."""
    return filter_logged_steps(log).select(
        "job_run_id",
        "job_name",
        "status",
        period_start("run_started_at", "day").alias("run_date"),
        when(is_success(), 1).otherwise(0).alias("is_success"),
        when(is_failure(), 1).otherwise(0).alias("is_failure"),
    )


def performance_summary(log: DataFrame) -> DataFrame:
    """Return each job's run count, success count and mean duration in seconds, ordered by run count descending."""
    # Integer division avoids double rounding: a decimal `avg` is already rounded to ten decimal places.
    total_seconds = "sum(run_duration_seconds)"
    timed_runs = "nullif(count(run_duration_seconds), 0)"
    avg_hundredths = expr(
        f"bigint(sign({total_seconds})) * ((abs({total_seconds}) * 200 + {timed_runs}) DIV (2 * {timed_runs}))"
    )
    return (
        filter_logged_steps(log)
        .groupBy("job_name")
        .agg(
            F.count("*").alias("total_runs"),
            count_if(is_success()).alias("successful_runs"),
            (avg_hundredths * expr("0.01")).cast("decimal(18,2)").alias("avg_sec"),
        )
        .orderBy(desc("total_runs"), "job_name")
    )


def duration_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Return each job's approximate p50, p95 and p99 durations, with a relative rank error of 1/`accuracy`."""
    percentiles = (50, 95, 99)
    quantiles = percentile_approx(
        "run_duration_seconds", [p / 100 for p in percentiles], accuracy
    )
    timed_steps = filter_logged_steps(log).filter(
        col("run_duration_seconds").isNotNull()
    )
    job_stats = timed_steps.groupBy("job_name").agg(
        F.count("*").alias("timed_runs"), quantiles.alias("quantiles")
    )
    percentile_cols = [
        col("quantiles")[index].alias(f"p{p}") for index, p in enumerate(percentiles)
    ]
    return job_stats.select("job_name", "timed_runs", *percentile_cols)
