"""Streaming jobs over raw items: item facts and the co-purchase counts used by the recommender."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_set,
    date_diff,
    lit,
    sort_array,
)

from tillhouse.operators.baskets import filter_named_products, shared_orders
from tillhouse.operators.facts import with_product_details
from tillhouse.operators.joins import skew_join
from tillhouse.operators.staging import stage_items, stage_orders
from tillhouse.sources.schemas import ITEM_FACTS, column_names
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import BatchTable, DatedBatchTable, PartitionedTable
from tillhouse.streaming.job import StreamJob, increment_totals

MAX_DAYS_APART = 30


class ItemFacts(StreamJob):
    """Joins a stream of items with a stream of orders, and appends the item facts.

    Either side may arrive first, by up to `max_days_apart` days. Rows are buffered in a table rather than in
    a stream-stream join, which cannot split a skewed order id and needs a state lookup for every row. A
    batch join against the last few weeks' files avoids both problems.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        products: DataFrame,
        supplies: DataFrame,
        max_days_apart: int = MAX_DAYS_APART,
    ) -> None:
        super().__init__(spark, folder)
        self.products = products
        self.supplies = supplies
        self.max_days_apart = max_days_apart
        buffer_schema = (
            "order_id string, is_item boolean, landed_on date, order_item_id string, product_id string, "
            "ordered_at timestamp_ntz"
        )
        self.arrivals = DatedBatchTable(
            spark,
            f"{folder}/arrivals",
            buffer_schema,
            "landed_on",
            max_days_apart // 2 + 1,
        )
        self.facts = BatchTable(spark, f"{folder}/item_facts", ITEM_FACTS)

    def result(self) -> DataFrame:
        return self.facts.read()

    def _prepare(self, raw_items: DataFrame, raw_orders: DataFrame) -> DataFrame:
        items = stage_items(raw_items, "landed_on").withColumn("is_item", lit(True))
        orders = stage_orders(raw_orders, "landed_on").withColumn("is_item", lit(False))
        combined_df = items.unionByName(orders, allowMissingColumns=True).filter(
            "order_id IS NOT NULL"
        )
        return combined_df.select(*column_names(self.arrivals.schema))

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        min_landed_on = batch_df.agg(F.min("landed_on")).first()[0]
        if min_landed_on is None:
            return
        self.arrivals.write_batch(batch_df, batch_id)
        recent_df = self.arrivals.read_since(
            min_landed_on - timedelta(days=self.max_days_apart)
        )
        new_df = recent_df.filter(col("batch") == batch_id)
        previous_df = recent_df.filter(col("batch") < batch_id)
        joined_df = materialize(
            self._match(new_df, recent_df).unionByName(self._match(previous_df, new_df))
        )
        self.facts.write_batch(
            with_product_details(joined_df, self.products, self.supplies), batch_id
        )

    def _match(
        self, item_source_df: DataFrame, order_source_df: DataFrame
    ) -> DataFrame:
        items = item_source_df.filter("is_item").select(
            "order_id", "order_item_id", "product_id", "landed_on"
        )
        orders = order_source_df.filter("NOT is_item").selectExpr(
            "order_id", "ordered_at", "landed_on AS order_landed_on"
        )
        is_within_window = (
            F.abs(date_diff("landed_on", "order_landed_on")) <= self.max_days_apart
        )
        return skew_join(items, orders, "order_id").filter(is_within_window)


class CoPurchaseCounts(StreamJob):
    """Maintains the number of baskets containing each item pair, however far apart an order's items arrive.

    Baskets are held in keyed state. Each micro-batch receives the updated baskets and their newly added items.
    It adds the pairs of baskets that gained items to the counts and subtracts those baskets' previous pairs.
    """

    SCHEMA = "item string, other_item string, shared_orders bigint"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        products: DataFrame,
        num_buckets: int = 8,
        state_partitions: int | None = None,
    ) -> None:
        super().__init__(spark, folder, state_partitions)
        self.names = filter_named_products(products).select("product_id", "item")
        bucket_expr = f"pmod(hash(item), {num_buckets:d})"
        counts_schema = f"{self.SCHEMA}, batch_id bigint"
        self.counts = PartitionedTable(
            spark, f"{folder}/pair_counts", counts_schema, "bucket", bucket_expr
        )

    def result(self) -> DataFrame:
        return self.counts.read().drop("batch_id")

    def _prepare(self, raw_items: DataFrame) -> DataFrame:
        order_items = (
            stage_items(raw_items)
            .join(self.names, "product_id")
            .select("order_id", "item")
            .dropna()
        )
        baskets = order_items.groupBy("order_id").agg(
            sort_array(collect_set("item")).alias("basket")
        )
        return baskets.unionByName(
            order_items.dropDuplicates(), allowMissingColumns=True
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        baskets = batch_df.groupBy("order_id").agg(
            F.max("basket").alias("basket"), collect_set("item").alias("added")
        )
        changed_baskets = materialize(baskets.filter(array_size("added") > 0))
        signed_baskets = changed_baskets.selectExpr(
            "stack(2, basket, 1, array_except(basket, added), -1) AS (basket, sign)"
        )
        increments_df = shared_orders(signed_baskets, weight=col("sign")).filter(
            col("shared_orders") != 0
        )
        increment_totals(self.counts, increments_df, ["item", "other_item"], batch_id)
