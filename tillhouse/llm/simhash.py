"""Near-duplicate detection with SimHash, using pigeonhole blocking for an exact Hamming distance search.

See Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling" (2007). Two fingerprints that
differ in at most d bits agree in at least 3 of any d + 3 blocks, so they match in a join on some combination of 3.
"""

import json
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    expr,
    forall,
    from_json,
    get,
    inline,
    lit,
    nullif,
)

from tillhouse.llm.batches import WordBatch, expand, rebatch
from tillhouse.llm.components import find_connected_components
from tillhouse.llm.documents import (
    MAX_SORT_KEY,
    filter_selected_documents,
    document_key,
    summarize_selection,
    text_or_empty,
    working_space,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import materialize

_FINGERPRINT_BITS = 64
_KEY_BLOCKS = 3
_BLOCK_COMBINATIONS_TYPE = (
    "array<array<struct<choice: int, mask: bigint, passed_over: array<bigint>>>>"
)
_BATCH_BYTES = 2**21
_MAX_BATCH_ROWS = 2**12
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


class _BlockCombination(NamedTuple):
    """Blocks that form a join key: their combined bit mask, and the masks of earlier blocks that were skipped."""

    mask: int
    passed_over: tuple[int, ...]


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_rows: int = 128,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest ID in its connected component.

    Documents are connected if their fingerprints differ in at most `max_distance` bits. Null texts and texts
    without words have fingerprint 0 and so form a group. A group whose IDs are all null has a null
    `component_id`. `bucket_rows` is passed to `find_near_duplicate_pairs` and does not affect the result.
    """
    with working_space(docs.sparkSession) as keep:
        groups_df = _with_component_roots(
            docs, shingle_words, max_distance, bucket_rows
        )
        component_id = nullif(col("leader.place"), lit(MAX_SORT_KEY)).alias(
            "component_id"
        )
        return keep(groups_df.select("doc_id", "fingerprint", component_id))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_rows: int = 128,
) -> DataFrame:
    """Keep the row with the smallest ID in each of the `near_duplicate_groups`, preserving all columns."""
    with working_space(docs.sparkSession) as keep:
        groups_df = _with_component_roots(
            docs, shingle_words, max_distance, bucket_rows
        )
        return filter_selected_documents(
            docs, keep(summarize_selection(groups_df, col("document") == col("leader")))
        )


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's 64-bit SimHash: the bits set in over half its shingle hashes. A short text is one shingle."""
    words = WordBatch.lowered(texts)
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    text_idx, positions = expand(shingle_counts)
    hashes = words.run_hashes(
        words.offsets[text_idx] + positions,
        np.minimum(words.counts, shingle_words)[text_idx],
    )
    bit_counts = [
        np.bincount(text_idx * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > shingle_counts[:, None],
            axis=1,
            bitorder="little",
        )
        .view("<i8")
        .ravel()
    )


def find_near_duplicate_pairs(
    nodes_df: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Return the unique `node` pairs whose distinct `fingerprint` values are within Hamming distance `max_distance`.

    A bucket with more than `bucket_rows` fingerprints is not self-joined. Its members differ only in
    the bits outside its key, so those bits are recursively split into blocks until every bucket is small enough.
    """
    if not 0 <= max_distance <= _FINGERPRINT_BITS - _KEY_BLOCKS:
        raise ValueError(
            f"max_distance must be between 0 and {_FINGERPRINT_BITS - _KEY_BLOCKS}"
        )
    # This minimum guarantees that an oversized bucket has enough free bits to be split again.
    bucket_rows = max(bucket_rows, 2 ** (max_distance + _KEY_BLOCKS - 1))
    combos = [_BlockCombination(0, ())]
    joinable_dfs = []
    oversized_df, parent_ids = nodes_df.select(
        "node", "fingerprint", lit(0).alias("parent")
    ), [0]
    while parent_ids:
        combos_by_parent = [[] for _ in combos]
        for parent_id in parent_ids:
            for combo in _generate_block_combinations(combos[parent_id], max_distance):
                combos_by_parent[parent_id].append(
                    {"choice": len(combos), **combo._asdict()}
                )
                combos.append(combo)
        child_combos = get(
            from_json(lit(json.dumps(combos_by_parent)), _BLOCK_COMBINATIONS_TYPE),
            col("parent"),
        )
        keyed_df = oversized_df.select("*", inline(child_combos)).withColumn(
            "bucket", expr("fingerprint & mask")
        )
        counted_df = keyed_df.withColumn(
            "members", count("*").over(Window.partitionBy("bucket", "choice"))
        )
        collisions_df = materialize(counted_df.filter("members > 1"))
        joinable_dfs.append(collisions_df.filter(col("members") <= bucket_rows))
        oversized_df = collisions_df.filter(col("members") > bucket_rows).selectExpr(
            "node", "fingerprint", "choice AS parent"
        )
        parent_ids = sorted(
            row.parent for row in oversized_df.select("parent").distinct().collect()
        )

    left_df = reduce(DataFrame.unionByName, joinable_dfs)
    right_df = left_df.selectExpr(
        "bucket", "choice", "node AS other", "fingerprint AS other_fingerprint"
    )
    diff_bits = col("fingerprint").bitwiseXOR(col("other_fingerprint"))
    is_near_duplicate = (col("fingerprint") < col("other_fingerprint")) & (
        bit_count(diff_bits) <= max_distance
    )
    is_first_match = forall(
        "passed_over", lambda block_mask: diff_bits.bitwiseAND(block_mask) != 0
    )
    return (
        left_df.join(right_df, ["bucket", "choice"])
        .filter(is_near_duplicate & is_first_match)
        .select("node", "other")
    )


def _generate_block_combinations(
    parent: _BlockCombination, max_distance: int
) -> Iterator[_BlockCombination]:
    """Yield the block combinations over the bits outside `parent.mask`. Masks are signed to match Spark's integers."""
    bit_masks = [1 << bit for bit in range(_FINGERPRINT_BITS - 1)] + [
        -(1 << (_FINGERPRINT_BITS - 1))
    ]
    free_bits = [mask for mask in bit_masks if not parent.mask & mask]
    num_blocks = max_distance + _KEY_BLOCKS
    block_masks = [sum(free_bits[i::num_blocks]) for i in range(num_blocks)]
    for selected in combinations(range(num_blocks), _KEY_BLOCKS):
        skipped = [block_masks[i] for i in range(selected[-1]) if i not in selected]
        yield _BlockCombination(
            parent.mask + sum(block_masks[i] for i in selected),
            (*parent.passed_over, *skipped),
        )


def _with_component_roots(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Return each row's fingerprint and component root (`leader`). Fingerprints are deduplicated before the search."""
    texts_df = docs.select("doc_id", document_key(), text_or_empty())
    schema = texts_df.drop("text").schema.add("fingerprint", "long")
    fingerprints_df = materialize(
        texts_df.mapInArrow(partial(_fingerprint_batches, shingle_words), schema)
    )
    nodes_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("document").alias("node"))
    )
    components_df = find_connected_components(
        find_near_duplicate_pairs(nodes_df, max_distance, bucket_rows)
    )
    roots_df = nodes_df.join(components_df, "node", "left").select(
        "fingerprint", coalesce("root", "node").alias("leader")
    )
    return lookup_join(fingerprints_df, roots_df, "fingerprint")


def _fingerprint_batches(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, _BATCH_BYTES):
        for offset in range(0, len(batch), _MAX_BATCH_ROWS):
            chunk = batch.slice(offset, _MAX_BATCH_ROWS)
            yield chunk.drop_columns("text").append_column(
                "fingerprint", compute_fingerprints(chunk["text"], shingle_words)
            )
