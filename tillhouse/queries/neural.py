"""Queries for the neural model, its training samples and embeddings, and neighbor search over stored vectors."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    col,
    collect_set,
    explode,
    lit,
    try_mod,
)

from tillhouse.functions.scores import is_finite_vector
from tillhouse.operators import ordering
from tillhouse.operators.facts import sold_units
from tillhouse.operators.neighbors import near_others, nearest_others
from tillhouse.operators.staging import Staging
from tillhouse.queries.hybrid import sales_lines
from tillhouse.recommenders.interactions import Interactions
from tillhouse.recommenders.neural import NeuralModel
from tillhouse.recommenders.requests import TOP_N
from tillhouse.session import run_concurrently
from tillhouse.sources.landing import read_input
from tillhouse.sources.scratch import materialize

STORED_DIMENSIONS = 64


def encode_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the orders and items in the sales lines as contiguous indices, assigned in sorted order."""
    lines = materialize(
        sales_lines(spark, data_dir).select(col("order_id").alias("order"), "item")
    )

    def encode_column(column: str) -> DataFrame:
        encoded_df, _ = ordering.encode_ids(lines, column, "idx")
        return encoded_df.select(
            lit(column).alias("kind"), col(column).alias("original"), "idx"
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            spark, [partial(encode_column, column) for column in lines.columns]
        ),
    )


def uniform_negative_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training samples: one positive per order line and as many random order-item pairs as negatives."""
    return _load_interactions(spark, data_dir).samples().drop("sample_no")


def neural_train_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sample count and mean batch loss for each training epoch."""
    return fit_neural_model(spark, data_dir).losses


def neural_item_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the learned embedding for each sold item."""
    return fit_neural_model(spark, data_dir).item_vectors


def neural_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sold item's learned embedding and its five nearest neighbors in the embedding space."""
    model = fit_neural_model(spark, data_dir)
    vectors = model.item_vectors.select("item", col("embedding").alias("item_vector"))
    return model.similar_items().join(vectors, "item")


def neural_score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each order's purchased items, plus one item assigned round-robin, with the neural model."""
    interactions = _load_interactions(spark, data_dir)
    round_robin_df = interactions.orders.withColumn(
        "item_idx", try_mod("order_idx", lit(interactions.item_count))
    )
    extra_items = round_robin_df.join(interactions.items, "item_idx").select(
        "order_id", "item"
    )
    # Explode into pairs last, from rows already partitioned by order, so that scoring avoids a shuffle.
    baskets = interactions.lines.groupBy("order_id").agg(
        collect_set("item").alias("basket")
    )
    candidates = baskets.join(extra_items, "order_id").withColumn(
        "item", explode(array_union("basket", array("item")))
    )
    pairs = candidates.select(
        "order_id", "item", array_contains("basket", col("item")).alias("bought")
    )
    return NeuralModel.fit(interactions).score(pairs)


def embedding_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact five nearest neighbors of each valid stored vector by cosine similarity."""
    return nearest_others(
        _read_stored_vectors(spark, data_dir), TOP_N
    ).withColumnRenamed("query_id", "vec_id")


def approx_embedding_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbors of each valid stored vector, for catalogs too large for exact search."""
    return near_others(_read_stored_vectors(spark, data_dir), TOP_N).withColumnRenamed(
        "query_id", "vec_id"
    )


def fit_neural_model(spark: SparkSession, data_dir: str) -> NeuralModel:
    """Train the neural model on all sales."""
    return NeuralModel.fit(_load_interactions(spark, data_dir))


def _load_interactions(spark: SparkSession, data_dir: str) -> Interactions:
    staging = Staging.of_folder(spark, data_dir)
    return Interactions.of_facts(
        sold_units(staging.items, staging.orders, staging.products)
    )


def _read_stored_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors = read_input(spark, data_dir, "embeddings").toDF("id", "vector")
    return vectors.filter(is_finite_vector("vector", STORED_DIMENSIONS))
