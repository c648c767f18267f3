"""Tests for nearest neighbor search against a brute-force baseline."""

import numpy as np
import pytest

from tests.compare import assert_rows_equal, collect_rows
from tillhouse.functions.matrices import normalize_rows
from tillhouse.operators import neighbors
from tillhouse.operators.neighbors import build_cell_index, near_others, nearest_others
from tillhouse.queries.neural import approx_embedding_neighbors, embedding_neighbors


def random_vectors(num_rows, dimensions=16):
    """Generate random vectors where a third are identical and one is all zeros."""
    vectors = (
        np.random.default_rng(3).normal(size=(num_rows, dimensions)).astype(np.float32)
    )
    vectors[::3] = vectors[:1]
    vectors[1:2] = 0
    return vectors


def vectors_to_df(frame, vectors):
    return frame("id bigint, vector array<float>", enumerate(vectors.tolist()))


def brute_force_neighbors(vectors, k):
    unit_vectors = normalize_rows(vectors.astype(float))
    return [
        (query_id, rank, neighbor_id, float(similarities[neighbor_id]))
        for query_id, similarities in enumerate(unit_vectors @ unit_vectors.T)
        for rank, neighbor_id in enumerate(
            [
                i
                for i in np.argsort(-similarities.round(9), kind="stable").tolist()
                if i != query_id
            ][:k],
            start=1,
        )
    ]


def recall(approx, exact):
    kth_similarity = {
        query_id: similarity for query_id, _, _, similarity in sorted(exact)
    }
    return np.mean(
        [
            similarity >= kth_similarity[query_id] - 1e-9
            for query_id, _, _, similarity in approx
        ]
    )


@pytest.mark.parametrize("block_rows", [7, 1000])
def test_exact_search_is_independent_of_block_size(frame, block_rows):
    vectors = random_vectors(60)
    assert_rows_equal(
        nearest_others(vectors_to_df(frame, vectors), 5, block_rows),
        brute_force_neighbors(vectors, 5),
    )


def test_each_block_pair_is_processed_in_one_tile(spark, frame, monkeypatch):
    rows_processed = spark.sparkContext.accumulator(0)
    original_in_tiles = neighbors._in_tiles

    def spy_in_tiles(queries, candidates, tile_fn, *args):
        def spy_tile_fn(left, right):
            rows_processed.add(len(left) + len(right))
            return tile_fn(left, right)

        return original_in_tiles(queries, candidates, spy_tile_fn, *args)

    monkeypatch.setattr(neighbors, "_in_tiles", spy_in_tiles)
    vectors, num_blocks = random_vectors(60), 6
    assert_rows_equal(
        nearest_others(vectors_to_df(frame, vectors), 5, block_rows=60 // num_blocks),
        brute_force_neighbors(vectors, 5),
    )
    assert rows_processed.value == 60 * (num_blocks + 1)


@pytest.mark.parametrize("block_rows", [9, 40])
def test_symmetric_tiling_preserves_results_for_null_and_duplicate_ids(
    frame, monkeypatch, block_rows
):
    monkeypatch.setattr(neighbors, "_MIN_QUERY_BLOCK_ROWS", 4)
    ids = [*range(60), None, None, 1, 2, *[3] * 8]
    vectors_df = frame(
        "id bigint, vector array<float>",
        zip(ids, random_vectors(72).tolist(), strict=True),
    )
    search_inputs = neighbors._as_queries(vectors_df, 5), neighbors._as_candidates(
        vectors_df
    )
    expected_df = neighbors.nearest(*search_inputs, 72, 72, block_rows=block_rows)
    assert_rows_equal(
        nearest_others(vectors_df, 5, block_rows),
        collect_rows(expected_df),
        tolerance=0,
    )


def test_few_pairs_are_ranked_in_double_precision(monkeypatch):
    original_rank_keys = neighbors._rank_keys
    pair_counts = []

    def spy_rank_keys(left, right, tie_break):
        pair_counts.append(len(left) * len(right))
        return original_rank_keys(left, right, tie_break)

    monkeypatch.setattr(neighbors, "_rank_keys", spy_rank_keys)
    unit_vectors = normalize_rows(
        np.random.default_rng(0).normal(size=(neighbors.BLOCK_ROWS, 16))
    )
    neighbors._exact_top_k(unit_vectors[:500], unit_vectors, 6)
    assert sum(pair_counts) < 0.05 * 500 * len(unit_vectors)


@pytest.mark.parametrize("length", [1e-4, 1, 30])
@pytest.mark.parametrize("spread", [0, 1e-5, 1e-3, 1])
def test_single_precision_pruning_preserves_top_k_among_near_ties(spread, length):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(40, 64))[rng.integers(40, size=9000)]
    vectors = length * normalize_rows(
        centroids + spread * rng.normal(size=centroids.shape)
    )
    vectors[0] = 0
    rank_keys = np.rint(vectors[:300] * 1e9 @ vectors.T)
    expected = np.argsort(-rank_keys, axis=1, kind="stable")[:, :6]
    assert np.array_equal(
        np.sort(neighbors._exact_top_k(vectors[:300], vectors, 6)), np.sort(expected)
    )


@pytest.mark.parametrize("search", [nearest_others, near_others])
@pytest.mark.parametrize("rows", [0, 1, 4])
def test_search_returns_all_neighbors_with_fewer_than_k_vectors(frame, search, rows):
    vectors = random_vectors(rows)
    assert_rows_equal(
        search(vectors_to_df(frame, vectors), 5), brute_force_neighbors(vectors, 5)
    )


def test_approximate_search_has_high_recall_and_exact_similarities(frame):
    vectors = random_vectors(1500, dimensions=32)
    approx = sorted(
        collect_rows(near_others(vectors_to_df(frame, vectors), 5, block_rows=200))
    )

    assert [row[:2] for row in approx] == [
        (query_id, rank) for query_id in range(1500) for rank in range(1, 6)
    ]
    assert len(
        {
            (query_id, neighbor_id)
            for query_id, _, neighbor_id, _ in approx
            if query_id != neighbor_id
        }
    ) == len(approx)
    assert approx == sorted(approx, key=lambda row: (row[0], -round(row[3], 9), row[2]))
    unit_vectors = normalize_rows(vectors.astype(float))
    assert [row[3] for row in approx] == pytest.approx(
        [unit_vectors[i] @ unit_vectors[j] for i, _, j, _ in approx]
    )
    assert recall(approx, brute_force_neighbors(vectors, 5)) >= 0.8


def test_candidate_pair_fraction_decreases_with_table_size(frame):
    def compute_pair_fraction(num_rows):
        vectors_df = vectors_to_df(
            frame, np.random.default_rng(0).normal(size=(num_rows, 16))
        )
        members, probes = build_cell_index(vectors_df, num_rows, count=5, recall=0.85)
        assert members.count() == num_rows
        return (
            members.select("cell").join(probes.select("cell"), "cell").count()
            / num_rows**2
        )

    assert 1.5 * compute_pair_fraction(6000) < compute_pair_fraction(400) < 0.25


def test_queries_with_too_few_candidates_still_return_k_neighbors(frame):
    actual_df = near_others(vectors_to_df(frame, random_vectors(90)), 5, recall=0.01)
    assert_rows_equal(
        actual_df.select("query_id", "rank"),
        [(query_id, rank) for query_id in range(90) for rank in range(1, 6)],
    )


def test_approximate_search_has_high_recall_on_stored_embeddings(
    spark, sample_dir, messy_dir
):
    for data_dir in (sample_dir, messy_dir):
        approx = collect_rows(approx_embedding_neighbors(spark, data_dir))
        exact = collect_rows(embedding_neighbors(spark, data_dir))
        assert_rows_equal([row[:2] for row in approx], [row[:2] for row in exact])
        assert recall(approx, exact) >= 0.8


@pytest.mark.parametrize(("block_rows", "districts"), [(1000, 1), (200, 3)])
def test_query_is_shuffled_once_per_cell_group_and_returns_top_k_of_probed_cells(
    frame, monkeypatch, block_rows, districts
):
    vectors = random_vectors(400, dimensions=32)
    members, probes = build_cell_index(
        vectors_to_df(frame, vectors), 400, count=5, recall=0.85
    )
    candidate_pairs = set(
        collect_rows(
            probes.select("id", "cell")
            .join(members.selectExpr("id AS other", "cell"), "cell")
            .drop("cell")
        )
    )
    expected_by_query = {query_id: [] for query_id in range(400)}
    for query_id, _, neighbor_id, similarity in brute_force_neighbors(vectors, 400):
        if (query_id, neighbor_id) in candidate_pairs:
            expected_by_query[query_id].append(
                (
                    query_id,
                    len(expected_by_query[query_id]) + 1,
                    neighbor_id,
                    similarity,
                )
            )
    original_search = neighbors._search
    query_counts = []

    def spy_search(queries, *args, **kwargs):
        query_counts.append(queries.count())
        return original_search(queries, *args, **kwargs)

    monkeypatch.setattr(neighbors, "_search", spy_search)
    actual_df = near_others(vectors_to_df(frame, vectors), 5, block_rows=block_rows)
    assert_rows_equal(
        actual_df, [row for rows in expected_by_query.values() for row in rows[:5]]
    )
    assert max(query_counts) <= 400 * districts < probes.count()


def test_rows_with_duplicate_id_share_probe_budget(frame):
    vectors_df = vectors_to_df(frame, np.random.default_rng(0).normal(size=(200, 16)))
    _, probes = build_cell_index(
        vectors_df.union(vectors_df.filter("id = 7")), 201, count=5, recall=0.85
    )
    cell_counts = dict(
        collect_rows(probes.select("id", "cell").distinct().groupBy("id").count())
    )
    assert cell_counts[7] == (cell_counts[8] + 1) // 2
