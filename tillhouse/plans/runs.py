"""Warehouse runs, their steps, and the run log table that records them."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import run_log
from tillhouse.session import create_local_dataframe
from tillhouse.sources import schemas
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import MonthlyTable

BUILD = "build"
RETENTION_DAYS = 90


@dataclass(frozen=True)
class Run:
    """One invocation of a job.

    `full_refresh` rebuilds the facts from scratch. With `warn_only`, failed checks do not stop the run.
    """

    invocation_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    full_refresh: bool = False
    warn_only: bool = False
    target_name: str = run_log.DEFAULT_TARGET
    started_at: datetime = field(default_factory=lambda: datetime.now(UTC))


@dataclass(frozen=True)
class Step:
    """A completed build or check.

    `step` is 'build' or the check type. `row_count` counts a built relation's rows or a check's failures.
    """

    layer: str
    table_name: str
    step: str = BUILD
    column_name: str = ""
    status: str = "success"
    row_count: int | None = None
    table_rows: int | None = None
    rows_written: int | None = None
    materialization: str | None = None
    seconds: float = 0.0
    message: str | None = None

    def as_result(self) -> tuple:
        """Convert the step to a tuple matching `schemas.STEP_RESULT`."""
        if self.step == BUILD:
            name = self.table_name
            relation = f"{self.layer}.{self.table_name}"
            kind = "seed" if self.layer == "seed" else "model"
        else:
            name = f"{self.step}_{self.table_name}_{self.column_name}"
            relation = None
            kind = "test"
        seconds = Decimal(f"{self.seconds:.6f}")
        return (
            name,
            kind,
            self.status,
            self.message,
            self.rows_written,
            self.materialization,
            relation,
            seconds,
            None,
        )


def build_step_report(spark: SparkSession, steps: Sequence[Step]) -> DataFrame:
    """Return one row per step with its layer, table, type, column, status and row or failure count."""
    return create_local_dataframe(
        spark,
        [
            (
                step.layer,
                step.table_name,
                step.step,
                step.column_name,
                step.status,
                step.row_count,
            )
            for step in steps
        ],
        "layer string, table_name string, step string, column_name string, status string, row_count bigint",
    )


def _to_naive_utc(timestamp: datetime) -> datetime:
    return timestamp.astimezone(UTC).replace(tzinfo=None)


class RunLog(MonthlyTable):
    """The run log table, with one row per executed step, partitioned by the month the run started."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, schemas.RUN_LOG, "run_started_at")

    def record(self, run: Run, steps: Sequence[Step]) -> None:
        """Log the steps of a warehouse run in a single append."""
        run_metadata = (
            run.invocation_id,
            _to_naive_utc(run.started_at),
            run.target_name,
            run.full_refresh,
        )
        results = create_local_dataframe(
            self.spark,
            [
                (*run_metadata, position, *step.as_result())
                for position, step in enumerate(steps, start=1)
            ],
            f"{schemas.RUN}, position int, {schemas.STEP_RESULT}",
        )
        counts_by_table = {
            step.table_name: step.row_count for step in steps if step.step == BUILD
        }
        row_counts = create_local_dataframe(
            self.spark, counts_by_table.items(), "table_name string, row_count bigint"
        )
        self.append(
            run_log.build_step_entries(
                results, row_counts, _to_naive_utc(datetime.now(UTC))
            )
        )

    def record_results(self, runs: DataFrame, row_counts: DataFrame) -> DataFrame:
        """Log every step in a DataFrame of completed runs, and return the appended rows."""
        return self._add(
            run_log.build_step_entries(
                run_log.explode_run_steps(runs),
                row_counts,
                _to_naive_utc(datetime.now(UTC)),
            )
        )

    def record_external(
        self, reports: DataFrame, target_name: str = run_log.DEFAULT_TARGET
    ) -> DataFrame:
        """Log reports from external jobs, and return the appended rows."""
        return self._add(run_log.build_external_entries(reports, target_name))

    def publish_history(self) -> DataFrame:
        """Register the log as the Spark SQL view `job_run_history`, which reflects later appends and prunes."""
        return self.publish(run_log.HISTORY_VIEW, run_log.history)

    def prune(
        self, retention_days: int = RETENTION_DAYS, as_of: date | None = None
    ) -> None:
        """Delete runs started more than `retention_days` before `as_of`. Rows with a null start time are kept."""
        self.delete_before(
            (as_of or datetime.now(UTC).date()) - timedelta(days=retention_days)
        )

    def _add(self, entries: DataFrame) -> DataFrame:
        # Materialize first so that the returned IDs match the stored IDs.
        entries = materialize(entries)
        self.append(
            self._nothing(self.schema).unionByName(entries, allowMissingColumns=True)
        )
        return entries
