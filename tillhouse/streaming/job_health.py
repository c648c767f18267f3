"""Streaming job health metrics computed from the run log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window

from tillhouse.operators.run_log import is_failure, is_success, filter_logged_steps
from tillhouse.sources.tables import MonthlyTable
from tillhouse.streaming.job import StreamJob, upsert_partitions

WINDOW_DAYS = 7


class JobHealth(StreamJob):
    """Maintains run counts, failure counts and max duration per job over sliding windows starting each UTC midnight.

    Late data is always accepted, so there is no watermark. The state holds one row per job and day.
    """

    SCHEMA = (
        "window_start date, job_name string, total_runs bigint, successful_runs bigint, failed_runs bigint, "
        "max_seconds decimal(18,6)"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window_days: int = WINDOW_DAYS,
        state_partitions: int | None = None,
    ) -> None:
        super().__init__(spark, folder, state_partitions)
        self.window_days = window_days
        self.windows = MonthlyTable(
            spark, f"{folder}/job_health", self.SCHEMA, "window_start"
        )

    def result(self) -> DataFrame:
        return self.windows.read()

    def _prepare(self, run_log: DataFrame) -> DataFrame:
        return (
            filter_logged_steps(run_log)
            .groupBy(
                window("run_started_at", f"{self.window_days} days", "1 day"),
                "job_name",
            )
            .agg(
                count("*").alias("total_runs"),
                count_if(is_success()).alias("successful_runs"),
                count_if(is_failure()).alias("failed_runs"),
                F.max("run_duration_seconds").alias("max_seconds"),
            )
            .withColumn("window_start", col("window.start").cast("date"))
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        upsert_partitions(self.windows, batch_df, "window_start", "job_name")
