"""Exact top-k maximum inner product search, with one KD-tree per shard of vectors.

See Friedman, Bentley and Finkel, "An Algorithm for Finding Best Matches in Logarithmic Expected Time" (1977).
Distance is defined as the negated inner product. Vectors are integer-valued, so scores and ties are exact.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    floor,
    forall,
    lit,
    sequence,
    size,
    transform,
    when,
)

from tillhouse.functions.hashing import DEFAULT_SEED, hash_to_bucket
from tillhouse.llm.batches import expand
from tillhouse.llm.documents import working_space
from tillhouse.operators.ordering import top_n_per_group
from tillhouse.session import get_task_count
from tillhouse.sources.scratch import materialize

_MAX_DISTANCE = np.iinfo(np.int64).max
# Scores and bounds fit in 64 bits as long as the dimension times the largest squared component is below this.
_MAX_SQUARED_NORM = 2.0**61
# Every integer below this is exactly representable as a double.
_MAX_EXACT_FLOAT64_INT = 2**53
_HITS_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantize_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return `vec_id` and `vector`, quantizing each component x of `embedding` to floor(scale * x).

    Rows are dropped if the id, the vector or a component is null, if a component is not finite, or if scores
    could overflow 64 bits. Duplicate ids are deduplicated by keeping the lexicographically smallest vector.
    """
    scaled = transform("embedding", lambda value: value.cast("double") * scale)
    is_valid = forall(
        scaled, lambda value: value * value * size("embedding") < _MAX_SQUARED_NORM
    )
    valid_embeddings = embeddings.filter(col("vec_id").isNotNull() & is_valid)
    vector = transform(scaled, lambda value: floor(value))
    return valid_embeddings.groupBy(col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min(vector).alias("vector")
    )


def top_inner_products(
    vectors: DataFrame,
    is_query: Column,
    k: int,
    shard_rows: int = 8192,
    block_rows: int = 8192,
    leaf_rows: int = 128,
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for each query's top `k` matches, excluding itself.

    `vectors` is the output of `quantize_embeddings`, and `is_query` selects the queries from it.
    Ties go to the smaller id, a query with fewer than `k` candidates returns them all, and shorter vectors are
    zero-padded. A task holds one shard of about `shard_rows` vectors and one block of about `block_rows`
    queries. Each query searches its own shard first, then uses that kth score to prune the other shards.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    search = partial(_search_shard, k, leaf_rows)
    num_tasks = get_task_count(vectors.sparkSession)
    with working_space(vectors.sparkSession) as persist_result:
        materialized = materialize(
            vectors.select("vec_id", "vector", is_query.alias("is_query"))
        )
        num_vectors, num_queries = materialized.agg(
            F.count("*"), count_if("is_query")
        ).first()
        num_shards = max(2, math.ceil(num_vectors / shard_rows))
        num_blocks = max(1, math.ceil(num_queries / block_rows))
        points = materialized.withColumn(
            "shard", hash_to_bucket(num_shards, DEFAULT_SEED, "vec_id").cast("int")
        )
        queries = points.filter("is_query").select(
            col("vec_id").alias("query_id"), "vector", "shard"
        )

        def search_groups(
            candidates: DataFrame, group_queries: DataFrame, *group_keys: str
        ) -> DataFrame:
            sides = [
                side.toDF(*side.columns)
                .repartition(num_tasks, *group_keys)
                .groupBy(*group_keys)
                for side in (candidates, group_queries)
            ]
            return (
                sides[0]
                .cogroup(sides[1])
                .applyInArrow(lambda left, right: search(left, right), _HITS_SCHEMA)
            )

        local_hits = materialize(
            search_groups(
                points, queries.withColumn("kth", lit(None).cast("bigint")), "shard"
            )
        )
        kth_scores = local_hits.groupBy("query_id").agg(
            when(F.count("*") == k, F.min("score")).alias("kth")
        )
        remote_queries = queries.withColumnRenamed("shard", "home").join(
            kth_scores, "query_id", "left"
        )
        remote_queries = remote_queries.withColumn(
            "block",
            hash_to_bucket(num_blocks, DEFAULT_SEED + 1, "query_id").cast("int"),
        )
        remote_queries = remote_queries.withColumn(
            "shard", _explode_range(num_shards)
        ).filter("shard != home")
        remote_hits = search_groups(
            points.withColumn("block", _explode_range(num_blocks)),
            remote_queries,
            "shard",
            "block",
        )
        top_hits = top_n_per_group(
            local_hits.unionByName(remote_hits),
            ["query_id"],
            [desc("score"), "vec_id"],
            k,
        )
        return persist_result(top_hits.select("query_id", "rank", "vec_id", "score"))


class KdTree:
    """A balanced KD-tree, split at the median of each node's widest dimension. Node n has children 2n+1 and 2n+2.

    Each node stores the minimum bounding box of its points and their smallest id, so ties can be pruned too.
    """

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_rows: int) -> None:
        self._first_leaf = (
            2 ** max(0, math.ceil(math.log2(len(ids) / max(leaf_rows, 2)))) - 1
        )
        node_rows, lower_bounds, upper_bounds = [np.arange(len(ids))], [], []
        for node in range(2 * self._first_leaf + 1):
            node_points = points[node_rows[node]]
            mid = len(node_rows[node]) // 2
            lower_bounds.append(node_points.min(axis=0))
            upper_bounds.append(node_points.max(axis=0))
            if node < self._first_leaf:
                # Break ties by id, so the smallest ids of tied points are concentrated in a few leaves.
                order = np.lexsort(
                    (
                        ids[node_rows[node]],
                        node_points[
                            :, np.argmax(upper_bounds[node] - lower_bounds[node])
                        ],
                    )
                )
                node_rows += np.split(node_rows[node][order], [mid])
        self._corners = np.hstack([lower_bounds, upper_bounds])
        self._first_ids = np.array([ids[rows].min() for rows in node_rows])
        self._leaves = [
            (ids[rows], points[rows]) for rows in node_rows[self._first_leaf :]
        ]
        self.compared = 0

    def nearest(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        max_distances: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return distances and ids of each query's `k` nearest neighbours within its maximum distance.

        A query never matches itself, and unfilled slots have id `_MAX_DISTANCE`. The search is best-first and
        vectorized across queries: in each step, every query expands the nearest node in its own frontier.
        """
        distances = np.repeat(max_distances[:, None], k, axis=1)
        ids = np.full((len(queries), k), _MAX_DISTANCE)
        # Matrix multiplication is much faster on doubles than on integers.
        if (
            int(np.abs(queries).sum(axis=1).max()) * int(np.abs(self._corners).max())
            < _MAX_EXACT_FLOAT64_INT
        ):
            queries = queries.astype(np.float64)
        box_distances = self._box_distances(queries)
        rows = np.arange(len(queries))
        frontier = np.full_like(box_distances, _MAX_DISTANCE)
        frontier[:, 0] = box_distances[:, 0]
        while len(rows):
            nodes = frontier[rows].argmin(axis=1)
            bounds = frontier[rows, nodes]
            kth_distances = distances[rows, -1]
            frontier[rows, nodes] = _MAX_DISTANCE
            is_active = (bounds <= kth_distances) & (bounds < _MAX_DISTANCE)
            can_improve = is_active & (
                (bounds < kth_distances) | (self._first_ids[nodes] < ids[rows, -1])
            )
            is_internal = can_improve & (nodes < self._first_leaf)
            is_leaf = can_improve & (nodes >= self._first_leaf)
            for children in (2 * nodes[is_internal] + 1, 2 * nodes[is_internal] + 2):
                frontier[rows[is_internal], children] = box_distances[
                    rows[is_internal], children
                ]
            leaves, query_counts = np.unique(nodes[is_leaf], return_counts=True)
            query_rows_by_leaf = np.split(
                rows[is_leaf][np.argsort(nodes[is_leaf])], np.cumsum(query_counts)
            )[:-1]
            candidates = [
                self._scan(leaf, query_rows, query_ids, queries, distances[:, -1])
                for leaf, query_rows in zip(leaves, query_rows_by_leaf, strict=True)
            ]
            if candidates:
                _merge_top_k(
                    distances, ids, *map(np.concatenate, zip(*candidates, strict=True))
                )
            rows = rows[is_active]
        return distances, ids

    def _box_distances(self, queries: np.ndarray) -> np.ndarray:
        """Return the minimum distance from each query to each bounding box, attained at its best-scoring corner."""
        return -(
            np.hstack([np.minimum(queries, 0), np.maximum(queries, 0)])
            @ self._corners.T
        ).astype(np.int64)

    def _scan(
        self,
        leaf: int,
        rows: np.ndarray,
        query_ids: np.ndarray,
        queries: np.ndarray,
        kth_distances: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query row, distance and id for each point in a leaf within a query's current kth distance."""
        ids, points = self._leaves[leaf - self._first_leaf]
        scores = queries[rows] @ points.T.astype(queries.dtype, copy=False)
        self.compared += scores.size
        query_indices, point_indices = np.divmod(
            np.flatnonzero(scores >= -kth_distances[rows, None].astype(queries.dtype)),
            len(ids),
        )
        is_not_self = ids[point_indices] != query_ids[rows[query_indices]]
        query_indices = query_indices[is_not_self]
        point_indices = point_indices[is_not_self]
        return (
            rows[query_indices],
            -scores[query_indices, point_indices].astype(np.int64),
            ids[point_indices],
        )


def _merge_top_k(
    distances: np.ndarray,
    ids: np.ndarray,
    rows: np.ndarray,
    candidate_distances: np.ndarray,
    candidate_ids: np.ndarray,
) -> None:
    """Merge new candidates into each query's sorted top-k results, in place."""
    updated_rows = np.unique(rows)
    k = distances.shape[1]
    rows = np.concatenate([rows, np.repeat(updated_rows, k)])
    candidate_distances = np.append(candidate_distances, distances[updated_rows])
    candidate_ids = np.append(candidate_ids, ids[updated_rows])
    order = np.lexsort((candidate_ids, candidate_distances, rows))
    top_indices = order[
        np.searchsorted(rows[order], updated_rows)[:, None] + np.arange(k)
    ]
    distances[updated_rows], ids[updated_rows] = (
        candidate_distances[top_indices],
        candidate_ids[top_indices],
    )


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


def _search_shard(
    k: int, leaf_rows: int, points: pa.Table, queries: pa.Table
) -> pa.Table:
    column_names = ["query_id", "vec_id", "score"]
    if not len(points) or not len(queries):
        return pa.table([np.zeros(0, np.int64)] * len(column_names), column_names)
    vectors = pa.concat_arrays([*points["vector"].chunks, *queries["vector"].chunks])
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(1, lengths.max())), np.int64)
    matrix[expand(lengths)] = vectors.flatten().to_numpy()

    tree = KdTree(points["vec_id"].to_numpy(), matrix[: len(points)], leaf_rows)
    query_ids = queries["query_id"].to_numpy()
    distances, ids = tree.nearest(
        query_ids,
        matrix[len(points) :],
        k,
        -queries["kth"].fill_null(-_MAX_DISTANCE).to_numpy(),
    )
    rows, ranks = np.nonzero(ids != _MAX_DISTANCE)
    return pa.table(
        [query_ids[rows], ids[rows, ranks], -distances[rows, ranks]], column_names
    )
