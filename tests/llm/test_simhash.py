"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    lowered,
    place,
    generate_text,
    split_words,
)
from tillhouse.llm.components import find_connected_components
from tillhouse.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    near_duplicate_groups,
)

NEAR_DUPLICATES = [
    (100 + i, f"{generate_text(1, 400)} {generate_text(i, 2)}") for i in range(40)
]


def signed(unsigned):
    return unsigned - 2**64 * (unsigned >> 63)


def fingerprint(text):
    words = split_words(lowered(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def expected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def test_groups_and_deduplicated_rows_match_brute_force(documents):
    rows = EDGE_CASE_ROWS + NEAR_DUPLICATES
    fingerprints = [fingerprint(text) for _, text in rows]
    indices = range(len(rows))
    edges = [
        (a, b)
        for a, b in combinations(indices, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    representatives = [
        min(group, key=lambda i: (place(rows[i][0]), i))
        for group in expected_components(indices, edges).values()
    ]
    expected = [
        (rows[i][0], signed(fingerprints[i]), rows[representatives[i]][0])
        for i in indices
    ]
    assert_rows_equal(near_duplicate_groups(documents(rows)), expected)
    assert_rows_equal(
        drop_near_duplicates(documents(rows)),
        [(*rows[i], *CONFLICTING_COLUMNS) for i in set(representatives)],
    )


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_oversized_buckets_are_split_without_missing_or_duplicate_pairs(
    frame, distance
):
    rng = random.Random(distance)
    base_hash = rng.getrandbits(64)
    variable_bits = [63, *rng.sample(range(63), 15)]
    fingerprints = sorted(
        {
            base_hash
            ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randrange(5)))
            for _ in range(900)
        }
    )
    nodes_df = frame(
        "node int, fingerprint bigint", enumerate(map(signed, fingerprints))
    )
    pairs = combinations(range(len(fingerprints)), 2)
    expected = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= distance
    ]
    assert_rows_equal(
        map(
            sorted,
            collect_rows(find_near_duplicate_pairs(nodes_df, distance, bucket_rows=1)),
        ),
        expected,
    )


def test_connected_components_of_chain_star_and_random_graphs(frame):
    rng = random.Random(0)
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(199, n) for n in range(100, 150)]
        + [(7, 7), (1, 0)]
    )
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(150)]
    expected = [
        (node, min(group))
        for node, group in expected_components(range(400), edges).items()
        if node != min(group)
    ]
    assert_rows_equal(find_connected_components(frame("a int, b int", edges)), expected)


def test_handles_empty_input(documents):
    assert near_duplicate_groups(documents([])).isEmpty()
