"""Item-based recommendations from each customer's full purchase history."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, explode, lit, sequence, sort_array

from tillhouse.functions.hashing import DEFAULT_SEED, hash_to_bucket
from tillhouse.functions.scores import RANK_SCALE, rank_key
from tillhouse.operators.baskets import compute_co_purchase_similarity
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import top_n_per_group
from tillhouse.recommenders.requests import TOP_N
from tillhouse.session import get_task_count
from tillhouse.sources.scratch import materialize, scratch_scope

_CUSTOMERS_PER_BLOCK = 2**16
_MIN_CUSTOMERS_PER_BLOCK = 2**12
_PAIRS_PER_BLOCK = 2**20
_MAX_TERMS_PER_CHUNK = 2**16


def recommend_to_customers(
    baskets: DataFrame,
    orders: DataFrame,
    top_n: int = TOP_N,
    page_pairs: int = _PAIRS_PER_BLOCK,
) -> DataFrame:
    """Return each customer's `top_n` unpurchased items, ranked by summed co-purchase similarity to their history.

    `baskets` is the output of `build_order_baskets`. Histories are deduplicated, so even an account with a third
    of all orders costs no more to score than one that has bought every item. Ties are broken by item name.

    Scores are computed in tiles, each pairing a block of customers (`lane`) with a block of candidates (`page`)
    holding about `page_pairs` similarity pairs. A tile emits only its `top_n` candidates per customer, so the
    remaining scores are never materialized as rows.
    """
    with scratch_scope() as persist:
        baskets = materialize(baskets.select("order_id", "basket"))
        similarities = persist(
            compute_co_purchase_similarity(baskets).selectExpr(
                "item AS bought", "other_item AS item", "similarity"
            )
        )
        sales = lookup_join(
            orders.select("order_id", "customer_id").dropna(),
            baskets,
            "order_id",
            "inner",
        )
        purchases = sales.select("customer_id", explode("basket").alias("item"))
        histories = persist(
            purchases.groupBy("customer_id").agg(
                sort_array(collect_set("item")).alias("history")
            )
        )

    num_tasks = get_task_count(orders.sparkSession)
    num_customers = histories.count()
    num_customer_blocks = max(
        1,
        math.ceil(num_customers / _CUSTOMERS_PER_BLOCK),
        min(num_tasks, num_customers // _MIN_CUSTOMERS_PER_BLOCK),
    )
    block_counts = {
        "lane": num_customer_blocks,
        "page": max(1, math.ceil(similarities.count() / page_pairs)),
    }

    def partition_by_tile(
        df: DataFrame, key: str, hash_axis: str, replica_axis: str
    ) -> DataFrame:
        bucketed = df.withColumn(
            hash_axis, hash_to_bucket(block_counts[hash_axis], DEFAULT_SEED, key)
        )
        replicated = bucketed.withColumn(
            replica_axis, explode(sequence(lit(0), lit(block_counts[replica_axis] - 1)))
        )
        tile_id = (
            (col("page") * num_customer_blocks + col("lane")).cast("int").alias("tile")
        )
        return replicated.select(tile_id, *df.columns).repartitionById(
            min(num_tasks, num_customer_blocks * block_counts["page"]), "tile"
        )

    def score_tile(tile_histories: pa.Table, tile_similarities: pa.Table) -> pa.Table:
        return _top_k_in_tile(tile_histories, tile_similarities, top_n)

    scored = (
        partition_by_tile(histories, "customer_id", "lane", "page")
        .groupBy("tile")
        .cogroup(
            partition_by_tile(similarities, "item", "page", "lane").groupBy("tile")
        )
        .applyInArrow(score_tile, purchases.schema.toNullable().add("score", "double"))
    )
    top_items = top_n_per_group(
        scored, ["customer_id"], [rank_key("score").desc(), "item"], top_n
    )
    return top_items.select("customer_id", "rank", "item", "score")


def _top_k_in_tile(histories: pa.Table, similarities: pa.Table, top_n: int) -> pa.Table:
    """Return each customer's `top_n` unpurchased candidates in a tile, given all similarities of those candidates."""
    candidates = pc.unique(similarities["item"]).sort()
    sources = pc.unique(similarities["bought"])
    source_idx = _lookup_indices(similarities["bought"], sources)
    source_order = np.argsort(source_idx)
    pair_counts = np.bincount(source_idx, minlength=len(sources) + 1)
    candidate_idx = _lookup_indices(similarities["item"], candidates)[source_order]
    pair_scores = similarities["similarity"].to_numpy()[source_order]
    history = histories["history"].combine_chunks()
    customer_idx = pc.list_parent_indices(history).to_numpy()
    history_source_idx, history_candidate_idx = (
        _lookup_indices(history.flatten(), vocabulary)
        for vocabulary in (sources, candidates)
    )
    term_counts = pair_counts[history_source_idx]
    end_offsets = pair_counts.cumsum()[history_source_idx]
    num_cols = len(candidates) + 1

    chunk_ids = (
        np.bincount(customer_idx, term_counts, len(history)) + num_cols
    ).cumsum() // _MAX_TERMS_PER_CHUNK
    row_indices = [np.empty(0, int)]
    col_indices = [np.empty(0, int)]
    scores = [np.empty(0)]
    for start, num_rows in zip(
        *np.unique(chunk_ids, return_index=True, return_counts=True)[1:], strict=True
    ):
        chunk = slice(*np.searchsorted(customer_idx, [start, start + num_rows]))
        chunk_rows = np.arange(num_rows)
        pair_idx = np.repeat(
            end_offsets[chunk] - term_counts[chunk].cumsum(), term_counts[chunk]
        ) + np.arange(term_counts[chunk].sum())
        flat_idx = (
            np.repeat((customer_idx[chunk] - start) * num_cols, term_counts[chunk])
            + candidate_idx[pair_idx]
        )
        score_matrix = np.bincount(
            flat_idx, pair_scores[pair_idx], num_rows * num_cols
        ).reshape(num_rows, num_cols)
        # Similarities are positive, so 0 marks a non-candidate. Items outside this block map to the last column.
        score_matrix[customer_idx[chunk] - start, history_candidate_idx[chunk]] = 0
        rank_keys = np.where(score_matrix > 0, np.rint(score_matrix * RANK_SCALE), -1)
        for _ in range(min(top_n, len(candidates))):
            best_cols = rank_keys.argmax(axis=1)
            valid_rows = chunk_rows[rank_keys[chunk_rows, best_cols] >= 0]
            row_indices.append(start + valid_rows)
            col_indices.append(best_cols[valid_rows])
            scores.append(score_matrix[valid_rows, best_cols[valid_rows]])
            rank_keys[chunk_rows, best_cols] = -1
    return pa.table(
        {
            "customer_id": histories["customer_id"].take(np.concatenate(row_indices)),
            "item": candidates.take(np.concatenate(col_indices)),
            "score": np.concatenate(scores),
        }
    )


def _lookup_indices(
    values: pa.Array | pa.ChunkedArray, vocabulary: pa.Array
) -> np.ndarray:
    """Return each value's index in `vocabulary`, or `len(vocabulary)` if it is missing."""
    return pc.index_in(values, vocabulary).fill_null(len(vocabulary)).to_numpy()
