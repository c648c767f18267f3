"""Streaming jobs over raw orders: latest versions, daily revenue and continuous data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    date_diff,
    explode,
    lit,
    struct,
    zeroifnull,
)

from tillhouse.functions.dates import period_start
from tillhouse.operators.metrics import metric_query
from tillhouse.operators.staging import stage_orders
from tillhouse.plans.layers import ORDER_BALANCE_CHECK, ORDER_CUSTOMER_FK_CHECK
from tillhouse.sources.schemas import RAW_SCHEMAS
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import MonthlyTable
from tillhouse.streaming.job import StreamJob, increment_totals, upsert_partitions

MAX_DAYS_LATE = 7

# Sort columns for the versions of an order, in priority order. The version that sorts highest is the latest.
VERSION_ORDER = (
    "landed_on",
    "ordered_at",
    "order_total",
    "subtotal",
    "tax_paid",
    "store_id",
    "customer_id",
)


class LatestOrders(StreamJob):
    """Deduplicates orders to the latest version per order id, regardless of arrival order.

    The state holds each id's latest version and landing dates. Only the monthly partitions for those dates are read.
    """

    SCHEMA = (
        "order_id string, customer_id string, store_id string, ordered_at timestamp_ntz, "
        "subtotal decimal(16,2), tax_paid decimal(16,2), order_total decimal(16,2), landed_on date"
    )

    def __init__(
        self, spark: SparkSession, folder: str, state_partitions: int | None = None
    ) -> None:
        super().__init__(spark, folder, state_partitions)
        self.orders = MonthlyTable(
            spark, f"{folder}/latest_orders", self.SCHEMA, "landed_on"
        )

    def result(self) -> DataFrame:
        return self.orders.read()

    def _prepare(self, raw_orders: DataFrame) -> DataFrame:
        orders = stage_orders(raw_orders, "landed_on").filter("order_id IS NOT NULL")
        latest = F.max(struct(*VERSION_ORDER)).alias("latest")
        landing_dates = collect_set("landed_on").alias("days")
        return (
            orders.groupBy("order_id")
            .agg(latest, landing_dates)
            .select("order_id", "latest.*", "days")
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        months = self.orders.partitions_of(
            batch_df.select(explode("days").alias("landed_on"))
        )
        self.orders.upsert(batch_df, "order_id", within=months)


class DailyRevenue(StreamJob):
    """Maintains daily revenue and order volume per store, excluding duplicates and orders that arrive too late.

    Lateness is evaluated per row, because one point-of-sale terminal with a fast clock would advance a watermark
    past all other orders. Accepted orders are stored, and each batch recomputes only from its earliest order date.
    """

    SCHEMA = (
        "store_id string, order_date date, revenue decimal(26,2), order_volume bigint"
    )

    def __init__(
        self, spark: SparkSession, folder: str, max_days_late: int = MAX_DAYS_LATE
    ) -> None:
        super().__init__(spark, folder)
        self.max_days_late = max_days_late
        self.accepted = MonthlyTable(
            spark, f"{folder}/accepted_orders", RAW_SCHEMAS["raw_orders"], "ordered_at"
        )
        self.days = MonthlyTable(
            spark, f"{folder}/daily_revenue", self.SCHEMA, "order_date"
        )

    def result(self) -> DataFrame:
        return self.days.read()

    def _prepare(self, raw_orders: DataFrame) -> DataFrame:
        is_on_time = (
            date_diff("landed_on", period_start("ordered_at", "day"))
            <= self.max_days_late
        )
        return raw_orders.filter(is_on_time)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        min_order_date = batch_df.agg(F.min(period_start("ordered_at", "day"))).first()[
            0
        ]
        if min_order_date is None:
            return
        # A replayed batch appends duplicate rows, which are deduplicated on read like any resent order.
        self.accepted.append(batch_df)
        orders = stage_orders(self.accepted.read_since(min_order_date).distinct())
        daily_metrics = metric_query(
            orders,
            ("revenue", "order_volume"),
            ["store_id"],
            "day",
            period_name="order_date",
        )
        upsert_partitions(self.days, daily_metrics, "order_date")


class OrderChecks(StreamJob):
    """Maintains counts of order data quality violations per landing date. Orders must arrive in landing date order.

    The state retains every order id indefinitely, and each batch includes a marker row for each first-seen id.
    """

    SCHEMA = (
        "landed_on date, row_count bigint, null_ids bigint, null_times bigint, unknown_customers bigint, "
        "unbalanced bigint, repeated_ids bigint"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        customers: DataFrame,
        state_partitions: int | None = None,
    ) -> None:
        super().__init__(spark, folder, state_partitions)
        self.customers = customers
        self.days = MonthlyTable(
            spark,
            f"{folder}/daily_violations",
            f"{self.SCHEMA}, batch_id bigint",
            "landed_on",
        )

    def result(self) -> DataFrame:
        return self.days.read().drop("batch_id")

    def _prepare(self, raw_orders: DataFrame) -> DataFrame:
        orders = stage_orders(raw_orders, "landed_on").withColumn(
            "is_marker", lit(False)
        )
        markers = (
            orders.select("order_id")
            .dropna()
            .dropDuplicates()
            .withColumn("is_marker", lit(True))
        )
        return orders.unionByName(markers, allowMissingColumns=True)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        ids = batch_df.groupBy("order_id").agg(
            F.min("landed_on").alias("landed_on"), F.max("is_marker").alias("is_new")
        )
        orders = batch_df.filter("NOT is_marker")
        new_ids = ids.filter("is_new")
        violation_counts = (
            ORDER_CUSTOMER_FK_CHECK.mark_orphans(
                orders, {"stg_customer": self.customers}
            )
            .groupBy("landed_on")
            .agg(
                count("*").alias("row_count"),
                count_if(col("order_id").isNull()).alias("null_ids"),
                count_if(col("ordered_at").isNull()).alias("null_times"),
                count_if("is_orphan").alias("unknown_customers"),
                count_if(ORDER_BALANCE_CHECK.fails()).alias("unbalanced"),
            )
            .join(new_ids.groupBy("landed_on").count(), "landed_on", "left")
            .withColumn(
                "repeated_ids", col("row_count") - col("null_ids") - zeroifnull("count")
            )
            .drop("count")
        )
        increment_totals(self.days, violation_counts, ["landed_on"], batch_id)
