"""Sampling, training and prediction queries for the purchase-propensity ranker."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when, zeroifnull

from tillhouse.operators.catalog import get_cheapest_listings
from tillhouse.operators.facts import sold_units
from tillhouse.operators.sampling import with_split
from tillhouse.operators.staging import Staging, stage_products
from tillhouse.recommenders import ranker
from tillhouse.recommenders.ranker import (
    FEATURES,
    HOUR_OF_WEEK,
    PRODUCT_FEATURES,
    SAMPLE_KEY,
    Ranker,
)
from tillhouse.sources.landing import read_input
from tillhouse.sources.scratch import materialize


def ranker_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase as a positive sample with its six features."""
    samples = ranker.with_features(
        _build_purchases(Staging.of_folder(spark, data_dir)), target=1
    )
    return samples.select(
        "order_item_id", "order_id", "product_id", *FEATURES, "target"
    )


def unbought_negative_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw two negative samples per order from the products not in that order."""
    staging = Staging.of_folder(spark, data_dir)
    negatives = ranker.negative_samples(
        materialize(_build_purchases(staging).drop("order_item_id")), staging.products
    )
    return negatives.select(
        "order_id", "ordered_at", "draw_no", "product_id", *PRODUCT_FEATURES, "target"
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each purchase to a deterministic 80/20 train/test split."""
    return with_split(
        _build_purchases(Staging.of_folder(spark, data_dir)).select(*SAMPLE_KEY),
        SAMPLE_KEY,
    )


def ranker_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ranker's full dataset: positive and negative samples with their features and split."""
    staging = Staging.of_folder(spark, data_dir)
    samples = ranker.training_samples(_build_purchases(staging), staging.products)
    return samples.select("order_id", "product_id", *FEATURES, "target", "split")


def ranker_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the ranker and return its sample counts, test accuracy and test AUC."""
    counts = _sample_counts(spark, data_dir)
    filters = {
        "positives": col("target") == 1,
        "negatives": col("target") == 0,
        "train_rows": col("split") == "train",
        "test_rows": col("split") == "test",
    }
    size_aggs = [
        zeroifnull(F.sum(when(cond, col("samples")))).alias(name)
        for name, cond in filters.items()
    ]
    metrics = Ranker.fit(counts).evaluate(counts)
    return metrics.withColumn("sizes", counts.agg(struct(*size_aggs)).scalar()).select(
        "sizes.*", "accuracy", "auc"
    )


def ranker_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the purchase probability and class of each test sample."""
    samples = materialize(ranker_samples(spark, data_dir), partition_by="split")
    counts = ranker.count_samples(samples)
    is_test = col("split") == "test"
    return Ranker.fit(counts).predict_counted(
        samples.filter(is_test).drop("split"), counts.filter(is_test)
    )


def ranker_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranker's six features in descending order of importance."""
    return fit_ranker(spark, data_dir).importances(spark)


def ranker_score_menu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict purchase probability by hour of week for each product on the next menu, including unsold ones."""
    model = fit_ranker(spark, data_dir)
    next_menu = get_cheapest_listings(
        stage_products(read_input(spark, data_dir, "raw_products_next"))
    )
    return model.score_week(next_menu).select(
        "product_id", *HOUR_OF_WEEK, *PRODUCT_FEATURES, "probability"
    )


def fit_ranker(spark: SparkSession, data_dir: str) -> Ranker:
    """Fit the ranker on samples from the full sales history."""
    return Ranker.fit(_sample_counts(spark, data_dir))


def _sample_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    staging = Staging.of_folder(spark, data_dir)
    return ranker.sample_counts(_build_purchases(staging), staging.products)


def _build_purchases(staging: Staging) -> DataFrame:
    return ranker.purchases(sold_units(staging.items, staging.orders, staging.products))
