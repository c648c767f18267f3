"""Catalog of sold items, with popularity scores and content similarity based on price and product type."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    sequence,
    stddev_samp,
    struct,
)

from tillhouse.functions.hashing import DEFAULT_SEED, hash_to_bucket
from tillhouse.functions.scores import cosine_similarity, divide_or_zero
from tillhouse.operators.baskets import PRODUCT_COLUMNS, filter_named_products
from tillhouse.operators.neighbors import nearest
from tillhouse.session import get_task_count
from tillhouse.sources.scratch import materialize

CONTENT_FEATURES = ("price_z", "is_food_item", "is_drink_item")

_PAGE_ITEMS = 1024
_TILES_PER_TASK = 8


def content_vector(prefix: str = "") -> list[Column]:
    """Return the `CONTENT_FEATURES` as doubles, read from columns prefixed with `prefix`."""
    return [col(prefix + name).cast("double") for name in CONTENT_FEATURES]


def deduplicate_listings(
    products: DataFrame, key: str, order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Keep the first product row per `key`, sorted by `order_by` with nulls last. Flags are cast to 0 or 1."""
    sort_keys = [
        expr
        for name in order_by
        for expr in (col(name).isNull().alias(f"no_{name}"), col(name))
    ]
    flags = [
        col(name).cast("int").alias(name) for name in ("is_food_item", "is_drink_item")
    ]
    deduplicated = products.groupBy(key).agg(
        F.min(struct(*sort_keys, *flags)).alias("listing"), *aggregates
    )
    return deduplicated.select("*", "listing.*").drop(
        "listing", "product_type", *(f"no_{name}" for name in order_by)
    )


def get_cheapest_listings(products: DataFrame) -> DataFrame:
    """Return the price and flags of the cheapest row per product id, ignoring null ids and prices."""
    priced_products = products.filter(
        "product_id IS NOT NULL AND product_price IS NOT NULL"
    )
    return deduplicate_listings(
        priced_products, "product_id", ("product_price", "product_type")
    )


def _get_item_attributes(products: DataFrame, *aggregates: Column) -> DataFrame:
    return deduplicate_listings(
        products, "item", ("product_id", "product_price", "product_type"), *aggregates
    )


@dataclass(frozen=True)
class Catalog:
    """Catalog of sold items. `listings` has item, line_count, product_id, product_price and the food and drink flags.

    New items can be added. They have a null `line_count` and do not affect the popularity or price scaling.
    """

    listings: DataFrame
    size: int
    fewest_lines: int | None
    most_lines: int | None
    mean_price: float | None
    price_deviation: float | None

    @classmethod
    def of_lines(
        cls, lines: DataFrame, persist: Callable[[DataFrame], DataFrame] = materialize
    ) -> Self:
        """Build a catalog from lines with unit counts. Products sharing a name use the lowest id's attributes."""
        products = lines.groupBy(*PRODUCT_COLUMNS).agg(F.sum("units").alias("units"))
        return cls.of_listings(
            persist(_get_item_attributes(products, F.sum("units").alias("line_count")))
        )

    @classmethod
    def of_listings(cls, listings: DataFrame) -> Self:
        """Build a catalog from materialized listings. Price statistics are not weighted by sales."""
        size, min_lines, max_lines, price_sum, price_count, stddev = listings.agg(
            count("*"),
            F.min("line_count"),
            F.max("line_count"),
            F.sum("product_price"),
            count("product_price"),
            stddev_samp("product_price"),
        ).first()
        return cls(
            listings,
            size,
            min_lines,
            max_lines,
            float(price_sum / price_count) if price_count else None,
            stddev,
        )

    @cached_property
    def items(self) -> DataFrame:
        """The listings with `popularity` (min-max scaled line count), `price_z` and `is_new`."""
        min_lines = lit(self.fewest_lines).cast("bigint")
        max_lines = lit(self.most_lines).cast("bigint")
        popularity = divide_or_zero(
            col("line_count") - min_lines, max_lines - min_lines
        )
        is_new = col("line_count").isNull()
        return self._with_price_z(self.listings).withColumns(
            {"popularity": popularity, "is_new": is_new}
        )

    @cached_property
    def anchors(self) -> DataFrame:
        """Each item as the `anchor` of a comparison, with its content features prefixed by `anchor_`."""
        features = [col(name).alias(f"anchor_{name}") for name in CONTENT_FEATURES]
        return self.items.select(col("item").alias("anchor"), *features)

    def expand(
        self, df: DataFrame, key: str, items_per_block: int = _PAGE_ITEMS
    ) -> DataFrame:
        """Cross join `df` with the catalog items, for exports that produce a full matrix.

        The join runs in blocks: items are hashed into `page` buckets, and `df` into `lane` buckets by its unique
        `key`. A task holds at most one item bucket per block and nothing is broadcast. Not used for rankings.
        """
        num_tasks = get_task_count(df.sparkSession)
        item_buckets = max(1, math.ceil(self.size / items_per_block))
        row_buckets = math.ceil(_TILES_PER_TASK * num_tasks / item_buckets)

        def to_blocks(
            side: DataFrame,
            bucket_cols: dict[str, Column],
            replica_col: str,
            replicas: int,
        ) -> DataFrame:
            replica_ids = explode(
                sequence(lit(0).cast("bigint"), lit(replicas - 1).cast("bigint"))
            )
            return (
                side.withColumns(bucket_cols)
                .withColumn(replica_col, replica_ids)
                .repartition(num_tasks, "lane", "page")
            )

        left = to_blocks(
            df,
            {"lane": hash_to_bucket(row_buckets, DEFAULT_SEED, key)},
            "page",
            item_buckets,
        )
        right = to_blocks(
            self.items,
            {"page": hash_to_bucket(item_buckets, DEFAULT_SEED, "item")},
            "lane",
            row_buckets,
        )
        return left.join(right.hint("shuffle_hash"), ["lane", "page"]).drop(
            "lane", "page"
        )

    def content_similarity(self) -> DataFrame:
        """Return the content cosine similarity of every pair of distinct items. Values may be negative."""
        pairs = self.expand(self.anchors, "anchor").filter(col("anchor") != col("item"))
        return pairs.select(
            col("anchor").alias("item"),
            col("item").alias("other_item"),
            cosine_similarity(content_vector("anchor_"), content_vector()).alias(
                "similarity"
            ),
        )

    def new_items(self, products: DataFrame) -> DataFrame:
        """Return the unsold items in staged `products`, with prices standardized against the sold items."""
        unsold = filter_named_products(products).join(
            self.listings, "item", "left_anti"
        )
        return self._with_price_z(_get_item_attributes(unsold))

    def with_new_items(self, products: DataFrame) -> Self:
        """Return a copy of the catalog that includes the `new_items` from staged `products`."""
        new_listings = materialize(self.new_items(products).drop("price_z"))
        listings = self.listings.unionByName(new_listings, allowMissingColumns=True)
        return replace(self, listings=listings, size=self.size + new_listings.count())

    def most_alike(self, new_items: DataFrame, k: int) -> DataFrame:
        """Return the `k` nearest sold items for each of `new_items`, by price and product type."""
        vector = array(*content_vector()).alias("vector")
        queries = new_items.select(
            col("item").alias("query_id"), vector, lit(k).alias("wanted")
        )
        candidates = self.items.select(col("item").alias("neighbor_id"), vector)
        return nearest(queries, candidates, new_items.count(), self.size).toDF(
            "new_item", "rank", "item", "similarity"
        )

    def _with_price_z(self, items: DataFrame) -> DataFrame:
        mean = lit(self.mean_price).cast("double")
        stddev = lit(self.price_deviation).cast("double")
        return items.withColumn(
            "price_z",
            divide_or_zero(col("product_price").cast("double") - mean, stddev),
        )
