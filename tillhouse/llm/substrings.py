"""Exact substring deduplication: remove passages that occur earlier in the corpus, using seed-and-extend.

A window is `min_words` consecutive words. Its anchor is the n-gram of `anchor_words` words in it with the
smallest hash (Schleimer, Wilkerson and Aiken, "Winnowing", 2003), so equal windows have equal anchors, and
adjacent windows usually share one. A seed is one occurrence of an anchor, with the windows that selected it.
Seeds are joined on their anchors, and the surrounding words are fetched only for those with a match. All seeds
of an anchor are then extended together in both directions, comparing actual words without enumerating pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    flatten,
    lit,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from tillhouse.llm.batches import WordBatch, expand, rebatch
from tillhouse.llm.documents import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    document_key,
    matches,
    packed,
    text_or_empty,
    working_space,
)
from tillhouse.llm.spans import merge_spans
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import materialize, scratch_scope

# A seed covers `windows` windows starting at word `start`. Its anchor begins `lead` words after `start`.
_SEEDS_SCHEMA = (
    "anchor bigint, place bigint, variant bigint, start int, lead int, windows int"
)
# Adds the seed's text, which is null for a run of windows already confirmed as a repeat.
_MATCHES_SCHEMA = f"{_SEEDS_SCHEMA}, text string"
_SORT_COLUMNS = ["anchor", "place", "variant", "start"]
_BATCH_BYTES = 2**21


@dataclass(frozen=True)
class RepeatRule:
    """Repeat detection settings. A repeat has at least `min_words` words; the other fields only affect performance.

    To mitigate skew, seeds of an anchor that occurs more than `crowd` times are first expanded to full windows
    and joined on those, which distributes a very common phrase across all tasks.
    """

    min_words: int = 20
    anchor_words: int = 8
    crowd: int = 2048

    def __post_init__(self) -> None:
        if not 1 <= self.anchor_words <= self.min_words:
            raise ValueError("anchor_words must be between 1 and min_words")


def find_repeated_spans(docs: DataFrame, rule: RepeatRule = RepeatRule()) -> DataFrame:
    """Return each `document` and its `spans`: sorted, maximal word ranges covered by windows that also occur earlier.

    "Earlier" means in a document with a smaller id, or at a smaller offset in the same one. Words are split on
    ASCII whitespace and compared exactly. Duplicate rows do not count as repeats of each other. Documents
    without repeats are omitted.
    """
    texts = docs.select(document_key(), text_or_empty())
    with working_space(docs.sparkSession) as persist_result:
        seeded = texts.join(_find_shared_seeds(texts, rule), "document").dropDuplicates(
            ["document"]
        )
        seed_texts = seeded.select("document.*", "seeds", "text").mapInArrow(
            partial(_fetch_seed_text_batches, rule), _MATCHES_SCHEMA
        )
        sorted_seeds = seed_texts.repartition("anchor").sortWithinPartitions(
            *_SORT_COLUMNS
        )
        repeats = sorted_seeds.mapInArrow(
            partial(_extend_seed_batches, rule), _MATCHES_SCHEMA
        )
        end = col("start") + col("windows") + (rule.min_words - 1)
        spans = repeats.select(
            struct("place", "variant").alias("document"), "start", end.alias("end")
        )
        sorted_spans = sort_array(collect_list(struct("start", "end")))
        return persist_result(
            merge_spans(spans, "document")
            .groupBy("document")
            .agg(sorted_spans.alias("spans"))
        )


def remove_repeats(
    docs: DataFrame, rule: RepeatRule = RepeatRule(), count_as: str = "n_removed"
) -> DataFrame:
    """Remove the spans found by `find_repeated_spans` from `text`, and store the removed word count in `count_as`.

    All rows are returned. Texts without repeats, including nulls, are unchanged. In the others, each remaining
    word retains its leading whitespace.
    """
    with_spans = packed(docs.drop(count_as), document_key()).join(
        find_repeated_spans(docs, rule), "document", "left"
    )
    has_repeats = col("spans").isNotNull()
    text = col("row.text")
    with_spans = with_spans.withColumn(
        "words",
        when(has_repeats, matches(text, rf"\G[{WHITESPACE_CHARS}]*+{WORD_PATTERN}")),
    )
    starts = concat(array(lit(0)), col("spans.end"))
    ends = concat(col("spans.start"), array(size("words")))
    retained_words = flatten(
        zip_with(
            starts, ends, lambda start, end: F.slice("words", start + 1, end - start)
        )
    )
    removed_count = aggregate(
        "spans",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return with_spans.select(
        col("row")
        .withField(
            "text", when(has_repeats, array_join(retained_words, "")).otherwise(text)
        )
        .alias("row"),
        coalesce(removed_count, lit(0)).alias("removed"),
    ).select("row.*", col("removed").alias(count_as))


def _find_shared_seeds(texts: DataFrame, rule: RepeatRule) -> DataFrame:
    """Return each document's `seeds` whose anchor occurs more than once, omitting documents with none."""
    with scratch_scope() as persist_result:
        seeds = materialize(
            texts.select("document.*", "text").mapInArrow(
                partial(_winnow_batches, rule), _SEEDS_SCHEMA
            )
        )
        anchor_counts = seeds.groupBy("anchor").count().where("count > 1")
        shared_anchors = materialize(
            anchor_counts.select(
                "anchor", (col("count") > rule.crowd).alias("is_crowded")
            )
        )
        matched = lookup_join(seeds, shared_anchors, "anchor", "inner").groupBy(
            struct("place", "variant").alias("document")
        )
        return persist_result(
            matched.agg(
                collect_set(struct("start", "lead", "windows", "is_crowded")).alias(
                    "seeds"
                )
            )
        )


def _winnow_batches(
    rule: RepeatRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Generate seeds by winnowing. Ties go to the leftmost anchor, so the selection depends only on the window."""
    for batch in rebatch(batches, _BATCH_BYTES):
        words = WordBatch(batch["text"])
        doc_indices, starts = expand(np.maximum(words.counts - rule.min_words + 1, 0))
        if len(starts):
            hashes = words.run_hashes(
                np.arange(len(words) - rule.anchor_words + 1), rule.anchor_words
            )
            candidates = np.lib.stride_tricks.sliding_window_view(
                hashes, rule.min_words - rule.anchor_words + 1
            )
            windows = words.offsets[doc_indices] + starts
            anchor_offsets = candidates.argmin(axis=1)[windows]
            anchors = windows + anchor_offsets
            first_indices = np.flatnonzero(np.diff(anchors, prepend=-1))
            counts = np.diff(first_indices, append=len(anchors))
            yield _build_seed_batch(
                hashes[anchors[first_indices]],
                batch,
                doc_indices[first_indices],
                starts[first_indices],
                anchor_offsets[first_indices],
                counts,
            )


def _fetch_seed_text_batches(
    rule: RepeatRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Attach text to seeds. Repeats are resolved map-side, so a hot passage is shuffled only once per batch."""
    for batch in rebatch(batches, _BATCH_BYTES):
        words = WordBatch(batch["text"])
        doc_indices = expand(batch["seeds"].value_lengths().to_numpy())[0]
        starts, anchor_offsets, counts, is_hot_key = (
            field.to_numpy(False) for field in batch["seeds"].flatten().flatten()
        )
        seed_indices, shifts = expand(np.where(is_hot_key, counts, 1))
        doc_indices = doc_indices[seed_indices]
        is_hot_key = is_hot_key[seed_indices]
        starts = starts[seed_indices] + shifts
        anchor_offsets = anchor_offsets[seed_indices] - shifts
        counts = np.where(is_hot_key, 1, counts[seed_indices])
        word_offsets = words.offsets[doc_indices] + starts
        keys = words.run_hashes(
            word_offsets + anchor_offsets * ~is_hot_key,
            np.where(is_hot_key, rule.min_words, rule.anchor_words),
        )
        texts = pa.array(
            words.runs(word_offsets, counts + rule.min_words - 1),
            pa.binary(),
            size=len(word_offsets),
        ).view(pa.string())
        rows = _build_seed_batch(
            keys, batch, doc_indices, starts, anchor_offsets, counts
        ).append_column("text", texts)
        rows = rows.sort_by([(name, "ascending") for name in _SORT_COLUMNS])
        rows = pa.concat_batches(
            list(_extend_seed_batches(rule, [rows], is_final=False))
        )
        yield rows.filter(rows["text"].is_valid())
        yield _merge_adjacent_runs(rows.filter(rows["text"].is_null()))


def _extend_seed_batches(
    rule: RepeatRule, batches: Iterator[pa.RecordBatch], is_final: bool = True
) -> Iterator[pa.RecordBatch]:
    """Yield the repeats found in sorted seeds and, unless `is_final`, the seeds that are still unresolved.

    When an anchor spans batches, only its seeds containing a window's first occurrence are carried over.
    """
    carryover = []
    for batch in rebatch(batches, _BATCH_BYTES):
        yield batch.filter(batch["text"].is_null())
        seeds = pa.concat_batches([*carryover, batch.filter(batch["text"].is_valid())])
        if len(seeds):
            num_carried = sum(map(len, carryover))
            is_repeat = _find_repeated_windows(rule, seeds)
            is_unresolved = is_repeat.sum(axis=1) < seeds["windows"].to_numpy()
            yield _extract_repeat_runs(seeds[num_carried:], is_repeat[num_carried:])
            if not is_final:
                yield seeds[num_carried:].filter(is_unresolved[num_carried:])
            carryover = [
                seeds.filter(
                    pc.and_(
                        is_unresolved, pc.equal(seeds["anchor"], seeds["anchor"][-1])
                    )
                )
            ]


def _find_repeated_windows(rule: RepeatRule, seeds: pa.RecordBatch) -> np.ndarray:
    """Return a mask of the windows that also occur in an earlier seed. Seeds must be sorted by anchor and position."""
    max_offset = rule.min_words - rule.anchor_words
    is_repeat = np.zeros((len(seeds), max_offset + 1), bool)
    rows = np.flatnonzero(pd.Index(seeds["anchor"].to_numpy()).duplicated(keep=False))
    if not len(rows):
        return is_repeat
    anchors, anchor_offsets, counts = (
        seeds[name].to_numpy()[rows] for name in ("anchor", "lead", "windows")
    )
    words = WordBatch(seeds["text"].take(rows))
    codes = words.coded()[0]
    anchor_starts = words.offsets[:-1] + anchor_offsets

    def extend_matches(steps: range) -> list[np.ndarray]:
        """Return group labels for each step from the anchor's start. Seeds that still match share a label."""
        labels = [pd.factorize(anchors)[0]]
        for step in steps:
            labels.append(
                pd.factorize(
                    labels[-1] * len(words)
                    + codes.take(anchor_starts + step, mode="clip")
                )[0]
            )
        return labels

    left = extend_matches(range(-1, -max_offset - 1, -1))
    right = extend_matches(range(rule.min_words))
    for offset in range(max_offset + 1):
        window = anchor_offsets - offset
        seed_indices = np.flatnonzero((window >= 0) & (window < counts))
        window_keys = (
            left[offset][seed_indices] * len(rows)
            + right[rule.min_words - offset][seed_indices]
        )
        is_repeat[rows[seed_indices], window[seed_indices]] = pd.Index(
            window_keys
        ).duplicated()
    return is_repeat


def _extract_repeat_runs(
    seeds: pa.RecordBatch, is_repeat: np.ndarray
) -> pa.RecordBatch:
    """Return each seed's runs of consecutive repeated windows."""
    rows, edges = np.nonzero(np.diff(is_repeat, axis=1, prepend=False, append=False))
    return _build_run_batch(
        seeds,
        rows[::2],
        seeds["start"].to_numpy()[rows[::2]] + edges[::2],
        edges[1::2] - edges[::2],
    )


def _merge_adjacent_runs(runs: pa.RecordBatch) -> pa.RecordBatch:
    """Merge adjacent runs within each document, so a fully duplicated document becomes a single row."""
    runs = runs.sort_by([(name, "ascending") for name in _SORT_COLUMNS[1:]])
    places, variants, starts, counts = (
        runs[name].to_numpy() for name in (*_SORT_COLUMNS[1:], "windows")
    )
    is_same_document = (places == np.roll(places, 1)) & (
        variants == np.roll(variants, 1)
    )
    first_indices = np.flatnonzero(
        ~is_same_document | (starts != np.roll(starts + counts, 1))
    )
    return _build_run_batch(
        runs,
        first_indices,
        starts[first_indices],
        np.add.reduceat(counts, first_indices),
    )


def _build_run_batch(
    docs: pa.RecordBatch,
    doc_indices: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
) -> pa.RecordBatch:
    """Build rows with null text for runs of repeated windows. A run's position replaces the anchor to avoid skew."""
    positions = (starts.astype(np.int64) << 32) ^ docs["place"].to_numpy()[doc_indices]
    runs = _build_seed_batch(
        positions, docs, doc_indices, starts, np.zeros_like(starts), counts
    )
    return runs.append_column("text", pa.nulls(len(doc_indices), pa.string()))


def _build_seed_batch(
    anchors: np.ndarray,
    docs: pa.RecordBatch,
    doc_indices: np.ndarray,
    *span_columns: np.ndarray,
) -> pa.RecordBatch:
    key_columns = [docs[name].take(doc_indices) for name in ("place", "variant")]
    columns = [
        anchors.view(np.int64),
        *key_columns,
        *(values.astype(np.int32) for values in span_columns),
    ]
    return pa.record_batch(
        columns, ["anchor", "place", "variant", "start", "lead", "windows"]
    )
