"""Business metrics over order facts, and the daily time spine used to report them.

revenue            the sum of order totals, tax included
order_volume       the exact number of distinct order ids
total_supply_cost  the sum of the orders' supply costs
profit_margin      revenue minus supply cost: an amount, not a ratio
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    expr,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    lit,
    struct,
    when,
)

from tillhouse.functions.dates import (
    GRAINS,
    each_day,
    period_start,
    timestamp_ntz_literal,
)
from tillhouse.functions.money import MONEY_TOTAL_TYPE, total

METRICS = ("revenue", "order_volume", "total_supply_cost", "profit_margin")

# The first and last day of the warehouse calendar.
CALENDAR_START = date(2020, 1, 1)
CALENDAR_END = date(2027, 12, 31)

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def metric(name: str) -> Column:
    """Return the aggregate expression that computes one of `METRICS` over order facts."""
    revenue = total("order_total")
    supply_cost = total("order_supply_cost")
    aggregates = {
        "revenue": revenue,
        "order_volume": count_distinct("order_id"),
        "total_supply_cost": supply_cost,
        "profit_margin": (revenue - supply_cost).cast(MONEY_TOTAL_TYPE),
    }
    if name not in aggregates:
        raise ValueError(
            f"unknown metric {name!r}; expected one of {', '.join(METRICS)}"
        )
    return aggregates[name].alias(name)


def metric_query(
    orders: DataFrame,
    metrics: Sequence[str] = METRICS,
    by: Sequence[str] = (),
    grain: str | None = None,
    where: Column | str | None = None,
    period_name: str = "period_start",
) -> DataFrame:
    """Compute `metrics` over the orders matching `where`, grouped by the `by` columns and the time `grain`.

    Revenue and order volume do not use item measures, so they can also be computed from staged orders.
    """
    period_cols = (
        [period_start("ordered_at", grain).alias(period_name)] if grain else []
    )
    filtered_orders = orders if where is None else orders.filter(where)
    return filtered_orders.groupBy(*by, *period_cols).agg(*map(metric, metrics))


def aggregate_metrics_by_grain(orders: DataFrame) -> DataFrame:
    """Compute all metrics by day, week, month, quarter and year, with one row per `grain` and `period_start`.

    Distinct counts are not additive, and counting each grain separately would shuffle every order id five times.
    Instead, an id is counted in a period only if its previous occurrence is not in that period, so all
    grains are derived from one small table of (day, previous day) totals.
    """
    amount_aggs = [
        total(name).alias(name) for name in ("order_total", "order_supply_cost")
    ]
    order_window = Window.partitionBy("order_id").orderBy(asc_nulls_last("day"))
    day_pair_totals = (
        orders.groupBy("order_id", period_start("ordered_at", "day").alias("day"))
        .agg(*amount_aggs)
        .withColumn("previous_day", lag("day").over(order_window))
        .groupBy("day", "previous_day")
        .agg(*amount_aggs, count("order_id").alias("ids"))
    )
    periods = [
        struct(
            lit(grain).alias("grain"),
            period_start("day", grain).alias("period_start"),
            (period_start("day", grain) == period_start("previous_day", grain)).alias(
                "counted"
            ),
        )
        for grain in GRAINS
    ]
    order_volume = F.sum(when(col("counted"), 0).otherwise(col("ids"))).alias(
        "order_volume"
    )
    return (
        day_pair_totals.select("*", inline(array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            *(
                order_volume if name == "order_volume" else metric(name)
                for name in METRICS
            )
        )
    )


def time_spine(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Build a time spine with one `date_day` row per day from `start` to `end`, inclusive."""
    return spark.range(1, numPartitions=1).select(
        each_day(start, end).alias("date_day")
    )


def build_daily_series(
    orders: DataFrame,
    spine: DataFrame,
    start: date = CALENDAR_START,
    end: date = CALENDAR_END,
) -> DataFrame:
    """Return `total_revenue` and `total_orders` for each `spine` row in the date range; null on days without orders.

    Columns of `spine` other than `date_day`, such as a store id, act as grouping keys with one series per group.
    """
    by = [column for column in spine.columns if column != "date_day"]
    ordered_at = col("ordered_at")
    in_range = (ordered_at >= timestamp_ntz_literal(start)) & (
        ordered_at < timestamp_ntz_literal(end) + expr("INTERVAL 1 DAY")
    )
    daily_metrics = metric_query(
        orders, ("revenue", "order_volume"), by, "day", in_range, "date_day"
    )
    return (
        spine.filter(col("date_day").between(start, end))
        .join(daily_metrics, [*by, "date_day"], "left")
        .withColumnsRenamed(
            {"revenue": "total_revenue", "order_volume": "total_orders"}
        )
    )


def estimate_volumes(orders: DataFrame) -> DataFrame:
    """Estimate distinct order and customer counts by store and month, by store, by month and overall.

    HyperLogLog sketches are built once per store and month, then merged for the three subtotal levels.
    """
    id_cols_by_metric = {"order_volume": "order_id", "customer_count": "customer_id"}
    sketches = orders.groupBy(
        "store_id", period_start("ordered_at", "month").alias("order_month")
    ).agg(
        count("*").alias("row_count"),
        *(
            hll_sketch_agg(column, _SKETCH_BITS).alias(name)
            for name, column in id_cols_by_metric.items()
        ),
    )
    levels = lit(["store_month", "store", "month", "all"])
    return (
        sketches.cube("store_id", "order_month")
        .agg(
            get(levels, grouping_id().cast("int")).alias("level"),
            F.sum("row_count").alias("row_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in id_cols_by_metric
            ),
        )
        .select("level", "store_id", "order_month", "row_count", *id_cols_by_metric)
    )
