"""Queries for the hybrid recommender and its individual signals."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from tillhouse.operators import baskets, rules
from tillhouse.operators.catalog import CONTENT_FEATURES, Catalog
from tillhouse.operators.staging import Staging, stage_products
from tillhouse.recommenders.comparison import compare_weightings
from tillhouse.recommenders.customers import recommend_to_customers
from tillhouse.recommenders.hybrid import TUNED_WEIGHTS, HybridModel
from tillhouse.recommenders.requests import TOP_N, normalize_baskets
from tillhouse.sources.landing import read_input
from tillhouse.sources.scratch import materialize

# Train/test split date: models under evaluation train on earlier sales and are tested on the rest.
HOLDOUT_START = date(2024, 10, 1)


def sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count item facts per order and product, excluding those without a product name."""
    staging = Staging.of_folder(spark, data_dir)
    return baskets.aggregate_order_lines(
        staging.items, staging.orders, staging.products
    )


def item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sold item's unit count and its popularity, the count min-max scaled to [0, 1]."""
    return Catalog.of_lines(sales_lines(spark, data_dir)).items.select(
        "item", "line_count", "popularity"
    )


def order_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's basket of distinct items and its size."""
    staging = Staging.of_folder(spark, data_dir)
    baskets_df = baskets.build_order_baskets(
        staging.items, staging.orders, staging.products
    )
    return baskets_df.withColumn("basket_size", array_size("basket"))


def item_cf_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the co-purchase count and cosine similarity for each pair of items bought together."""
    return baskets.compute_co_purchase_similarity(order_baskets(spark, data_dir))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return itemsets of any size with at least 0.5% support."""
    support = (col("order_count") / col("basket_count")).alias("support")
    return _mine_itemsets(spark, data_dir).select("itemset", "order_count", support)


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confidence, lift and scaled lift of association rules with lift of at least 1."""
    return rules.with_scaled_lift(_mine_rules(spark, data_dir))


def basket_rule_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the items that the association rules suggest for each request's basket."""
    return rules.rule_scores(
        normalize_baskets(read_input(spark, data_dir, "rec_requests")),
        _mine_rules(spark, data_dir),
    )


def item_content_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sold item's standardized price and its food and drink flags."""
    items = Catalog.of_lines(sales_lines(spark, data_dir)).items
    return items.select("item", "product_id", "product_price", *CONTENT_FEATURES)


def item_content_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise content similarity of sold items from price and product type."""
    return Catalog.of_lines(sales_lines(spark, data_dir)).content_similarity()


def new_product_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar sold items for each never-sold item on the next menu."""
    catalog = Catalog.of_lines(sales_lines(spark, data_dir))
    next_menu = stage_products(read_input(spark, data_dir, "raw_products_next"))
    return catalog.most_alike(catalog.new_items(next_menu), TOP_N)


def hybrid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hybrid score and its four component signals for each request and candidate item."""
    return HybridModel.fit(sales_lines(spark, data_dir)).scores(
        read_input(spark, data_dir, "rec_requests")
    )


def hybrid_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top five items for each request using the tuned weights."""
    model = HybridModel.fit(sales_lines(spark, data_dir))
    return model.recommend(read_input(spark, data_dir, "rec_requests"), TUNED_WEIGHTS)


def recommend_with_new_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top five sold or new menu items per request, adding a new item at rank six if none is new."""
    next_menu = stage_products(read_input(spark, data_dir, "raw_products_next"))
    model = HybridModel.fit(sales_lines(spark, data_dir)).with_new_items(next_menu)
    return model.recommend_with_discovery(read_input(spark, data_dir, "rec_requests"))


def customer_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each customer's top five unpurchased items by co-purchase similarity to their purchase history."""
    return recommend_to_customers(
        order_baskets(spark, data_dir), Staging.of_folder(spark, data_dir).orders
    )


def hybrid_holdout_evaluation(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Run a leave-one-out evaluation of the default, tuned and popularity-only weights on holdout baskets."""
    return compare_weightings(Staging.of_folder(spark, data_dir), cutoff)


def _mine_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.frequent_itemsets(
        materialize(order_baskets(spark, data_dir).select("basket"))
    )


def _mine_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(rules.association_rules(_mine_itemsets(spark, data_dir)))
