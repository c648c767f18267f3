"""Exact and approximate k-nearest-neighbor search over vectors.

Queries and candidates are split into blocks of bounded size. A task multiplies one block of each (a tile)
and emits only each query's top-k candidates, so the cross join is never materialized. Scores are computed
in single precision first, then recomputed in double precision for the few candidates that survive pruning.

Queries are rows of (query_id, vector, wanted) and candidates are rows of (neighbor_id, vector). Results are
(query_id, rank, neighbor_id, similarity): the top `wanted` candidates excluding the query itself, ranked
by similarity rounded to nine decimal places and then by id.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    exists,
    explode,
    explode_outer,
    greatest,
    lit,
    percentile,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from tillhouse.functions.hashing import DEFAULT_SEED, hash_to_bucket
from tillhouse.functions.matrices import to_matrix, normalize_rows
from tillhouse.functions.scores import RANK_SCALE, rank_key
from tillhouse.operators.ordering import top_n_per_group
from tillhouse.session import get_task_count
from tillhouse.sources.scratch import materialize, scratch_scope

BLOCK_ROWS = 16_384
# A cell-restricted search scores only a small fraction of a tile's pairs, so its blocks can be larger.
_SHARD_ROWS = 4 * BLOCK_ROWS
_SHARD_FILL_FACTOR = 0.85
_MIN_QUERY_BLOCK_ROWS = 512
_MAX_SCORES_PER_CHUNK = 2**20
# With this many candidate groups per requested neighbor, two of a query's top k rarely fall in the same group.
_GROUPS_PER_NEIGHBOR = 64
_CELLS_PER_SQRT_ROWS = 4
_MIN_TRIALS = 300
_TILE_KEYS = ("district", "query_block", "candidate_block")
_QUERY_TO_CANDIDATE_COLUMNS = {
    "query_id": "neighbor_id",
    "query_vector": "neighbor_vector",
}
_CANDIDATE_TO_QUERY_COLUMNS = {
    "neighbor_id": "query_id",
    "neighbor_vector": "query_vector",
}


def nearest(
    queries: DataFrame,
    candidates: DataFrame,
    query_count: int,
    candidate_count: int,
    use_cosine: bool = True,
    block_rows: int = BLOCK_ROWS,
    others_only: bool = True,
    mutual: bool = False,
) -> DataFrame:
    """Return each query's exact nearest neighbors by cosine similarity, or by inner product if not `use_cosine`.

    The two counts only size the tiles, so upper bounds are sufficient. `others_only` excludes self-matches by id.
    Set `mutual` if queries and candidates are the same rows and every query has the same `wanted`. Each pair of
    blocks is then searched in both directions in one tile instead of two.
    """
    candidate_blocks = max(1, math.ceil(candidate_count / block_rows))
    query_blocks = _count_query_blocks(
        queries, query_count, candidate_blocks, block_rows
    )
    # Sharing tiles requires the same blocks on both sides, so skip it if that would underutilize the cluster.
    mutual = mutual and query_blocks < 2 * candidate_blocks
    layout = _single_shard_columns(
        candidate_blocks if mutual else query_blocks, candidate_blocks
    )
    return _search(
        queries.withColumns(layout),
        candidates.withColumns(layout),
        use_cosine,
        others_only,
        mutual=mutual,
    )


def nearest_others(
    vectors: DataFrame, count: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return the exact `count` nearest neighbors of each (id, vector) row by cosine similarity, excluding itself."""
    row_count = vectors.count()
    return nearest(
        _as_queries(vectors, count),
        _as_candidates(vectors),
        row_count,
        row_count,
        block_rows=block_rows,
        mutual=True,
    )


def near_others(
    vectors: DataFrame,
    count: int,
    recall: float = 0.85,
    seed: int = DEFAULT_SEED,
    block_rows: int = _SHARD_ROWS,
) -> DataFrame:
    """Return `count` approximate nearest neighbors of each (id, vector) row, excluding itself, at a target `recall`.

    Each vector is compared only with the members of the cells it probes (see `assign_cells_and_probes`). Vectors
    with too few matches in those cells fall back to exact search.
    """
    with scratch_scope() as retain:
        row_count = vectors.count()
        members, probes = assign_cells_and_probes(
            vectors, row_count, count, recall, seed
        )
        neighbors = materialize(
            _search_cells(members, probes, row_count, count, block_rows)
        )
        complete_queries = neighbors.filter(col("rank") == count)
        if fallback_count := row_count - complete_queries.count():
            fallback_queries = _as_queries(vectors, count).join(
                complete_queries, "query_id", "left_anti"
            )
            exact = nearest(
                fallback_queries,
                _as_candidates(members.drop("cell")),
                fallback_count,
                row_count,
                block_rows=block_rows,
            )
            neighbors = neighbors.join(
                complete_queries, "query_id", "left_semi"
            ).unionByName(exact)
        return retain(neighbors)


def build_cell_index(
    vectors: DataFrame,
    row_count: int,
    count: int,
    recall: float,
    seed: int = DEFAULT_SEED,
) -> tuple[DataFrame, DataFrame]:
    """Return the members and exploded probes from `assign_cells_and_probes`, both as (id, cell, vector)."""
    members, probes = assign_cells_and_probes(vectors, row_count, count, recall, seed)
    return members, probes.select("id", explode("cells").alias("cell"), "vector")


def assign_cells_and_probes(
    vectors: DataFrame,
    row_count: int,
    count: int,
    recall: float,
    seed: int = DEFAULT_SEED,
) -> tuple[DataFrame, DataFrame]:
    """Build an inverted file (IVF) index: cell members (id, cell, vector) and probe lists (id, cells, vector).

    The number of cells grows with the square root of `row_count`. Centroids are sampled vectors refined by one
    k-means iteration, and are never collected to the driver. Each candidate belongs only to its nearest cell. The
    number of probes needed to reach `recall` depends on the data, so it is calibrated by exact search on a sample.
    """

    def sample(population: DataFrame, size: int) -> DataFrame:
        return (
            population.orderBy(xxhash64(lit(seed), lit(size), "id"))
            .limit(size)
            .select("id", "vector")
        )

    def rank_cells(df: DataFrame, centroids: DataFrame, k: int) -> DataFrame:
        matches = nearest(
            _as_queries(df, k),
            _as_candidates(centroids),
            row_count,
            cell_count,
            others_only=False,
        )
        return matches.selectExpr(
            "query_id AS id", "neighbor_id AS cell", "rank AS turn"
        )

    # Ties are broken by id, so among duplicate vectors only the lowest ids can be returned as neighbors.
    candidates = materialize(
        top_n_per_group(vectors, ["vector"], ["id"], count + 1, "copy_no")
    )
    cell_count = math.ceil(_CELLS_PER_SQRT_ROWS * math.sqrt(row_count))
    initial_centroids = materialize(
        sample(candidates.filter(col("copy_no") == 1), cell_count)
    )
    mean_vector = vector_to_array(
        Summarizer.mean(array_to_vector(col("vector")))
    ).alias("vector")
    centroids = materialize(
        rank_cells(candidates, initial_centroids, 1)
        .join(candidates, "id")
        .groupBy(col("cell").alias("id"))
        .agg(mean_vector)
    )
    members = materialize(
        rank_cells(candidates, centroids, 1)
        .join(candidates, "id")
        .select("id", "cell", "vector")
    )

    sample_queries = materialize(
        sample(vectors, _MIN_TRIALS + cell_count).filter(
            exists("vector", lambda value: value != 0)
        )
    )
    ground_truth = nearest(
        _as_queries(sample_queries, count),
        _as_candidates(candidates),
        _MIN_TRIALS + cell_count,
        row_count,
    )
    neighbor_cells = ground_truth.join(
        _as_candidates(members), "neighbor_id"
    ).selectExpr("query_id AS id", "cell")
    probe_ranks = neighbor_cells.join(
        rank_cells(sample_queries, centroids, cell_count), ["id", "cell"]
    )
    probe_count = math.ceil(probe_ranks.agg(percentile("turn", recall)).first()[0] or 1)
    layout = _single_shard_columns(
        _count_query_blocks(vectors, row_count, 1, BLOCK_ROWS), 1
    )
    unique_ids = vectors.groupBy("id").count().filter(col("count") == 1)
    unique_id_rows, duplicate_id_rows = (
        vectors.join(unique_ids, "id", how) for how in ("left_semi", "left_anti")
    )
    # Rows with the same id share their probes, so cells are ranked across all of those rows.
    duplicate_id_rows = materialize(duplicate_id_rows)
    shared_probes = (
        rank_cells(duplicate_id_rows, centroids, probe_count)
        .join(duplicate_id_rows, "id")
        .select("id", array("cell"), "vector")
    )
    sides = _as_queries(unique_id_rows, probe_count).withColumns(
        layout
    ), _as_candidates(centroids).withColumns(layout)
    types = dict(vectors.dtypes)
    schema = f"id {types['id']}, cells array<{types['id']}>, vector {types['vector']}"
    return members, materialize(
        _in_tiles(*sides, _nearest_centroids_in_tile, schema).union(shared_probes)
    )


def _as_queries(vectors: DataFrame, count: int) -> DataFrame:
    return vectors.withColumnRenamed("id", "query_id").withColumn("wanted", lit(count))


def _as_candidates(vectors: DataFrame) -> DataFrame:
    return vectors.withColumnRenamed("id", "neighbor_id")


def _count_query_blocks(
    queries: DataFrame, query_count: int, candidate_blocks: int, block_rows: int
) -> int:
    task_count = get_task_count(queries.sparkSession)
    blocks_for_parallelism = min(
        math.ceil(2 * task_count / candidate_blocks),
        query_count // _MIN_QUERY_BLOCK_ROWS,
    )
    return max(1, math.ceil(query_count / block_rows), blocks_for_parallelism)


def _single_shard_columns(
    query_blocks: int, candidate_blocks: int
) -> dict[str, Column]:
    return {
        "district": lit(0),
        "query_blocks": lit(query_blocks),
        "candidate_blocks": lit(candidate_blocks),
    }


def _search(
    queries: DataFrame,
    candidates: DataFrame,
    use_cosine: bool = True,
    others_only: bool = True,
    by_cell: bool = False,
    mutual: bool = False,
) -> DataFrame:
    """Search within each shard (`district`). If `by_cell`, a candidate's `cell` must be in the query's `cells`."""
    id_type = queries.schema["query_id"].dataType.simpleString()

    def search_tile(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        results = [_top_k_in_tile(tile_queries, tile_candidates, use_cosine, by_cell)]
        if mutual and pc.any(tile_queries["both_ways"]).as_py():
            results.append(
                _top_k_in_tile(
                    *_swap_sides(tile_queries, tile_candidates), use_cosine, by_cell
                )
            )
        return pa.concat_tables(results, promote_options="default")

    schema = f"query_id {id_type}, wanted int, neighbor_id {id_type}, similarity double"
    hits = _in_tiles(queries, candidates, search_tile, schema, by_cell, mutual)
    rank_window = Window.partitionBy("query_id").orderBy(
        rank_key("similarity").desc(), "neighbor_id"
    )
    if others_only:
        hits = hits.filter(~col("query_id").eqNullSafe(col("neighbor_id")))
    ranked = hits.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= col("wanted")
    )
    return ranked.select("query_id", "rank", "neighbor_id", "similarity")


def _in_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    tile_func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    by_cell: bool = False,
    mutual: bool = False,
) -> DataFrame:
    """Split each shard (`district`) into `query_blocks` x `candidate_blocks` tiles and apply `tile_func` to each.

    If `mutual`, tiles below the diagonal are skipped, and queries in tiles above it are flagged `both_ways`.
    """

    def assign_block(block_count_col: str, key: str) -> Column:
        return hash_to_bucket(col(block_count_col), DEFAULT_SEED, key).cast("int")

    def explode_blocks(block_count_col: str) -> Column:
        return explode(sequence(lit(0), col(block_count_col).cast("int") - 1))

    left = queries.select(
        col("district").alias("district"),
        assign_block("query_blocks", "query_id").alias("query_block"),
        explode_blocks("candidate_blocks").alias("candidate_block"),
        "query_id",
        "wanted",
        col("vector").alias("query_vector"),
        *(["cells"] if by_cell else []),
    )
    right = candidates.select(
        col("district").alias("district"),
        explode_blocks("query_blocks").alias("query_block"),
        assign_block("candidate_blocks", "neighbor_id").alias("candidate_block"),
        "neighbor_id",
        col("vector").alias("neighbor_vector"),
        *(["cell"] if by_cell else []),
    )
    if mutual:
        left, right = (
            side.filter(col("query_block") <= col("candidate_block"))
            for side in (left, right)
        )
        left = left.withColumn("both_ways", col("query_block") < col("candidate_block"))
    task_count = get_task_count(queries.sparkSession)
    return (
        left.repartition(task_count, *_TILE_KEYS)
        .groupBy(*_TILE_KEYS)
        .cogroup(right.repartition(task_count, *_TILE_KEYS).groupBy(*_TILE_KEYS))
        .applyInArrow(tile_func, schema)
    )


def _swap_sides(queries: pa.Table, candidates: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Swap a tile's queries and candidates for the reverse direction of a mutual search."""
    k_values = pa.repeat(queries["wanted"][0], len(candidates))
    return candidates.rename_columns(_CANDIDATE_TO_QUERY_COLUMNS).append_column(
        "wanted", k_values
    ), queries.rename_columns(_QUERY_TO_CANDIDATE_COLUMNS)


def _top_k_in_tile(
    queries: pa.Table, candidates: pa.Table, use_cosine: bool, by_cell: bool
) -> pa.Table:
    """Return each query's top `wanted` candidates in a tile, plus one extra to allow for a self-match."""
    candidates = candidates.sort_by("neighbor_id")
    row_indices = [np.empty(0, int)]
    col_indices = [np.empty(0, int)]
    scores = [np.empty(0)]
    if len(queries) and len(candidates):
        left = to_matrix(queries["query_vector"])
        right = to_matrix(candidates["neighbor_vector"])
        if use_cosine:
            left = normalize_rows(left)
            right = normalize_rows(right)
        k_values = np.minimum(queries["wanted"].to_numpy() + 1, len(right))
        for k in np.unique(k_values):
            query_indices = np.flatnonzero(k_values == k)
            if by_cell:
                top_indices = _top_k_in_probed_cells(
                    left[query_indices],
                    right,
                    k,
                    queries["cells"].take(query_indices),
                    candidates["cell"],
                )
            else:
                top_indices = _exact_top_k(left[query_indices], right, k)
            for chunk in _split_into_chunks(
                np.flatnonzero(top_indices >= 0), right.shape[1]
            ):
                row_indices.append(query_indices[chunk // k])
                col_indices.append(top_indices.ravel()[chunk])
                # Recompute each dot product: a matrix product's floating-point rounding depends on the tile's shape.
                scores.append(
                    (left[row_indices[-1]] * right[col_indices[-1]]).sum(axis=1)
                )
    similarity = np.concatenate(scores)
    return (
        queries.select(["query_id", "wanted"])
        .take(np.concatenate(row_indices))
        .append_column(
            "neighbor_id", candidates["neighbor_id"].take(np.concatenate(col_indices))
        )
        .append_column(
            "similarity", pa.array(similarity.clip(-1, 1) if use_cosine else similarity)
        )
    )


def _nearest_centroids_in_tile(queries: pa.Table, centroids: pa.Table) -> pa.Table:
    """Return each query with the ids of its `wanted` nearest centroids."""
    centroids = centroids.sort_by("neighbor_id")
    top_indices = np.empty((len(queries), 0), int)
    if len(queries) and len(centroids):
        left = normalize_rows(to_matrix(queries["query_vector"]))
        right = normalize_rows(to_matrix(centroids["neighbor_vector"]))
        top_indices = np.sort(
            _exact_top_k(left, right, min(queries["wanted"][0].as_py(), len(right)))
        )
    offsets = np.arange(len(top_indices) + 1, dtype=np.int32) * top_indices.shape[1]
    cells = pa.ListArray.from_arrays(
        offsets, centroids["neighbor_id"].combine_chunks().take(top_indices.ravel())
    )
    return pa.table(
        {"id": queries["query_id"], "cells": cells, "vector": queries["query_vector"]}
    )


def _split_into_chunks(indices: np.ndarray, width: int) -> list[np.ndarray]:
    chunk_size = max(1, _MAX_SCORES_PER_CHUNK // max(1, width))
    return np.split(indices, range(chunk_size, len(indices), chunk_size))


def _rank_keys(
    left: np.ndarray, right: np.ndarray, tie_break: np.ndarray
) -> np.ndarray:
    keys = (left * RANK_SCALE) @ right.T
    np.rint(keys, out=keys)
    keys -= tie_break
    return keys


def _exact_top_k(left: np.ndarray, right: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top `k` rows of `right` for each row of `left`. Ties go to the lower index."""
    top_indices = np.empty((len(left), k), int)
    tie_break = np.arange(len(right)) / len(right)
    for chunk, indices in _iter_candidate_chunks(left, right, k):
        top_indices[chunk] = indices[
            _rank_keys(left[chunk], right[indices], tie_break[indices]).argpartition(
                -k
            )[:, -k:]
        ]
    return top_indices


def _iter_candidate_chunks(
    left: np.ndarray, right: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of `left` indices, each with all `right` indices that may be in the top `k` for any of its rows."""
    chunks = _split_into_chunks(np.arange(len(left)), len(right))
    if len(chunks[0]) * k >= len(right):
        # Skip pruning: a chunk's combined top-k results would cover most of `right` anyway.
        yield from ((chunk, np.arange(len(right))) for chunk in chunks)
        return
    left_scale, right_scale = (
        np.linalg.norm(side, axis=1).max() or 1.0 for side in (left, right)
    )
    right_float32 = (right / right_scale).astype(np.float32)
    # Twice the worst-case combined rounding error of two scores, plus twice the gap at which they can still tie.
    tolerance = 2 * (
        (left.shape[1] + 2) * np.finfo(np.float32).eps
        + 1 / (RANK_SCALE * left_scale * right_scale)
    )
    # Duplicate and zero vectors tie with many candidates. Sorting groups them, so few chunks get long candidate lists.
    for chunk in _split_into_chunks(np.argsort(left.sum(axis=1)), len(right)):
        indices = _prune_candidates(
            (left[chunk] / left_scale).astype(np.float32) @ right_float32.T,
            k,
            tolerance,
        )
        # Double-precision scores use twice the memory.
        yield from (
            (subchunk, indices)
            for subchunk in _split_into_chunks(chunk, 2 * len(indices))
        )


def _prune_candidates(scores: np.ndarray, k: int, tolerance: float) -> np.ndarray:
    """Return column indices, pruning only columns that trail `k` scores by more than `tolerance` in every row.

    The maxima of `k` column groups are `k` separate scores, so ranking only the maxima gives a safe threshold.
    """
    row_count, column_count = scores.shape
    group_count = min(column_count, _GROUPS_PER_NEIGHBOR * k)
    maxima = (
        scores[:, : column_count - column_count % group_count]
        .reshape(row_count, -1, group_count)
        .max(axis=1)
    )
    thresholds = (np.partition(maxima, -k, axis=1)[:, [-k]] - tolerance).astype(
        scores.dtype
    )
    return np.flatnonzero(~(scores < thresholds).all(axis=0))


def _top_k_in_probed_cells(
    left: np.ndarray,
    right: np.ndarray,
    k: int,
    probes: pa.ChunkedArray,
    candidate_cells: pa.ChunkedArray,
) -> np.ndarray:
    """Like `_exact_top_k`, but restricted to the cells each query probes. Missing results are padded with -1."""
    cells = pc.unique(candidate_cells)
    probes = probes.combine_chunks()

    def group_by_cell(
        cell_ids: pa.Array | pa.ChunkedArray, row_indices: np.ndarray
    ) -> list[np.ndarray]:
        cell_indices = pc.index_in(cell_ids, cells).fill_null(len(cells))
        end_offsets = np.bincount(
            cell_indices.to_numpy(), minlength=len(cells)
        ).cumsum()
        return np.split(
            row_indices[pc.sort_indices(cell_indices).to_numpy()], end_offsets
        )[: len(cells)]

    top_indices = np.full((len(left), k), -1)
    top_keys = np.full((len(left), k), -np.inf)
    queries_by_cell = group_by_cell(
        probes.flatten(), pc.list_parent_indices(probes).to_numpy()
    )
    for members, query_indices in zip(
        group_by_cell(candidate_cells, np.arange(len(right))),
        queries_by_cell,
        strict=True,
    ):
        for chunk in _split_into_chunks(query_indices, len(members)):
            keys = _rank_keys(left[chunk], right[members], members / len(right))
            improves_top_k = keys.max(axis=1) > top_keys[chunk, 0]
            chunk = chunk[improves_top_k]
            keys = np.hstack([top_keys[chunk], keys[improves_top_k]])
            indices = np.hstack(
                [
                    top_indices[chunk],
                    np.broadcast_to(members, (len(chunk), len(members))),
                ]
            )
            # argpartition leaves the lowest of the top k keys in the first column.
            selected = np.argpartition(keys, -k, axis=1)[:, -k:]
            top_indices[chunk], top_keys[chunk] = (
                np.take_along_axis(values, selected, axis=1)
                for values in (indices, keys)
            )
    return top_indices


def _search_cells(
    members: DataFrame, probes: DataFrame, row_count: int, count: int, block_rows: int
) -> DataFrame:
    """Find each query's nearest neighbors among the members of the cells it probes.

    Cells are hashed into shards (`district`) sized to nearly fill a block. A query is sent to a shard once,
    regardless of how many cells it probes there. An oversized shard is split into as many tiles as needed.
    """
    shard_count = max(1, math.ceil(row_count / block_rows / _SHARD_FILL_FACTOR))

    def assign_shard(cell: Column) -> Column:
        return hash_to_bucket(shard_count, DEFAULT_SEED, lit("district"), cell)

    members = members.withColumn("district", assign_shard(col("cell")))
    shard_probes = probes.withColumn(
        "district", explode_outer(array_distinct(transform("cells", assign_shard)))
    )
    shard_probes = shard_probes.withColumn(
        "cells", F.filter("cells", lambda cell: assign_shard(cell) == col("district"))
    )
    parallelism = probes.sparkSession.sparkContext.defaultParallelism
    blocks_for_parallelism = min(
        math.ceil(parallelism / shard_count), row_count // _MIN_QUERY_BLOCK_ROWS
    )
    block_count = ceil(F.count("*") / block_rows)
    query_blocks = shard_probes.groupBy("district").agg(
        greatest(block_count, lit(blocks_for_parallelism)).alias("query_blocks")
    )
    candidate_blocks = members.groupBy("district").agg(
        block_count.alias("candidate_blocks")
    )
    layout = materialize(query_blocks.join(candidate_blocks, "district"))
    queries, candidates = (
        side.join(layout, "district")
        for side in (_as_queries(shard_probes, count), members)
    )
    return _search(queries, _as_candidates(candidates), by_cell=True)
