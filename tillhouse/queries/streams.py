"""Queries that replay the full history through each streaming job in two batches, with a restart in between."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.operators.staging import Staging
from tillhouse.queries.facts import FIRST_LOAD_DAY
from tillhouse.queries.hybrid import sales_lines
from tillhouse.recommenders.hybrid import HybridModel
from tillhouse.sources.landing import read_input
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.streaming.csv_ingest import CsvIngest
from tillhouse.streaming.items import CoPurchaseCounts, ItemFacts
from tillhouse.streaming.job import StreamJob
from tillhouse.streaming.job_health import JobHealth
from tillhouse.streaming.orders import DailyRevenue, LatestOrders, OrderChecks
from tillhouse.streaming.recommendations import Recommendations
from tillhouse.streaming.replay import replay

# CSV lines have no arrival time, so each file's second batch starts at this line number.
SECOND_DELIVERY_LINE = 50


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each CSV record was loaded or quarantined, and which column failed validation."""
    job = CsvIngest(spark, create_scratch_folder(spark, "stream"))
    return replay(
        job,
        [read_input(spark, data_dir, "csv_lines")],
        "line_no",
        [lit(SECOND_DELIVERY_LINE)],
    )


def stream_order_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each order after upserting all duplicates and corrections."""
    return _replay_feeds(
        LatestOrders(spark, create_scratch_folder(spark, "stream")),
        data_dir,
        "raw_orders",
    )


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue and order volume per store, excluding duplicates and orders over a week late."""
    return _replay_feeds(
        DailyRevenue(spark, create_scratch_folder(spark, "stream")),
        data_dir,
        "raw_orders",
    )


def stream_order_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order rows and violations of each check by landing date, including IDs repeated from earlier dates."""
    job = OrderChecks(
        spark,
        create_scratch_folder(spark, "stream"),
        Staging.of_folder(spark, data_dir).customers,
    )
    return _replay_feeds(job, data_dir, "raw_orders")


def stream_item_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build item facts by joining items and orders that landed within 30 days of each other."""
    staging = Staging.of_folder(spark, data_dir)
    job = ItemFacts(
        spark,
        create_scratch_folder(spark, "stream"),
        staging.products,
        staging.supplies,
    )
    return _replay_feeds(job, data_dir, "raw_items", "raw_orders")


def stream_item_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the baskets containing each item and each item pair."""
    job = CoPurchaseCounts(
        spark,
        create_scratch_folder(spark, "stream"),
        Staging.of_folder(spark, data_dir).products,
    )
    return _replay_feeds(job, data_dir, "raw_items")


def stream_job_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each job's run, success and failure counts and maximum duration over sliding seven-day windows."""
    job = JobHealth(spark, create_scratch_folder(spark, "stream"))
    return replay(
        job,
        [read_input(spark, data_dir, "job_run_log")],
        "run_started_at",
        [timestamp_ntz_literal(FIRST_LOAD_DAY)],
    )


def stream_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five items per request using a hybrid model fitted once before the stream starts."""
    job = Recommendations(
        spark,
        create_scratch_folder(spark, "stream"),
        HybridModel.fit(sales_lines(spark, data_dir)),
    )
    return replay(
        job,
        [read_input(spark, data_dir, "rec_requests")],
        "requested_at",
        [timestamp_ntz_literal(FIRST_LOAD_DAY)],
    )


def _replay_feeds(job: StreamJob, data_dir: str, *feed_names: str) -> DataFrame:
    feeds = [read_input(job.spark, data_dir, name) for name in feed_names]
    return replay(job, feeds, "landed_on", [lit(FIRST_LOAD_DAY)])
