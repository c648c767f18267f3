"""Detect benchmark passages in training documents with spaced seeds, using only DataFrame functions.

See Burkhardt and Kärkkäinen, "Better Filtering with Gapped q-Grams" (2003). A mask such as 1101 hashes the
words at its ones and ignores those at its zeros, so a seed still matches when ignored words are substituted.

Flagging a document does not require joining it to every item it overlaps. High-frequency seeds, such as those
from a question template, are replaced by full-window seeds, under which the items sharing them are deduplicated.
Items shorter than the window are seeded with lower-weight masks and always compared using item-length masks.
"""

import json
from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    array_min,
    array_repeat,
    coalesce,
    col,
    concat,
    explode,
    expr,
    from_json,
    get,
    lit,
    lower,
    md5,
    sequence,
    size,
    stack,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.llm.documents import (
    document_key,
    matches,
    packed,
    text_or_empty,
    working_space,
)
from tillhouse.llm.spans import merge_spans
from tillhouse.operators.joins import (
    lookup_join,
    bloom_filter_matches,
    skew_join,
    semi_join_batch,
    anti_join_batch,
)
from tillhouse.sources.scratch import materialize

_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, flag in enumerate(mask) if flag == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap: `window` consecutive words matching a benchmark item with at most `substitutions` mismatches.

    The `masks` must detect every such window wherever the substitutions occur; this is validated on construction.
    An item shorter than the window, even a single word, must match in full within the `tolerance` for its length.
    Seeds that occur more than `crowd` times in the benchmark are replaced by longer ones without affecting results.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("111111", "11001010011")
    crowd: int = 64

    def __post_init__(self) -> None:
        placements = [
            {start + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for substituted_positions in combinations(
            range(self.window), self.substitutions
        ):
            if not any(
                placement.isdisjoint(substituted_positions) for placement in placements
            ):
                raise ValueError(
                    f"no mask survives substitutions at words {substituted_positions} of the window"
                )

    def tolerance(self, length: int) -> int:
        """Return the number of substitutions allowed in `length` words, at the window's rate and rounded down."""
        return length * self.substitutions // self.window


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return `document`, `item_id`, `start` and `end` for each maximal word span that overlaps a benchmark item.

    `benchmark` has `item_id` and `text`. Words are lowercased runs of letters and digits, indexed from
    0; `end` is exclusive. Seeds that cannot match any item are filtered out during the scan, so only the few
    words around each hit are shuffled. Null and empty texts on either side never match.
    The result has a row for every item that a passage overlaps. `detect_contamination` does not need this detail.
    """
    with working_space(docs.sparkSession) as persist_result:
        return persist_result(
            merge_spans(
                _find_spans(docs, benchmark, rule, "item_id"), "document", "item_id"
            )
        )


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return each row's `doc_id`, a `contaminated` flag for any benchmark overlap, and the `overlap_words` count.

    `first_item` is the smallest id among the overlapping items, or null if none of them has an id.
    """
    with working_space(docs.sparkSession) as persist_result:
        spans = materialize(_find_spans(docs, benchmark, rule))
        first_items = spans.groupBy("document").agg(
            F.min("first_item").alias("first_item")
        )
        coverage = (
            merge_spans(spans, "document")
            .groupBy("document")
            .agg(expr("sum(end - start) AS covered"))
        )
        overlap_stats = persist_result(first_items.join(coverage, "document"))
    report = docs.select("doc_id", document_key()).join(
        overlap_stats, "document", "left"
    )
    return report.selectExpr(
        "doc_id",
        "covered IS NOT NULL AS contaminated",
        "coalesce(covered, 0) AS overlap_words",
        "first_item",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop rows that overlap the benchmark, preserving all columns. Very few clean rows are shuffled."""
    with working_space(docs.sparkSession) as persist_result:
        contaminated_keys = persist_result(
            _find_spans(docs, benchmark, rule).select("document").distinct()
        )
    return anti_join_batch(
        packed(docs, document_key()), contaminated_keys, "document"
    ).select("row.*")


def _find_spans(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule, *group_cols: str
) -> DataFrame:
    """Return `document`, `start`, `end` and `first_item` for each verified hit.

    Matching items are aggregated together unless `group_cols` distinguishes them.
    """
    texts = docs.select(document_key(), text_or_empty())
    items = benchmark.select("item_id", text_or_empty()).withColumn(
        "length", size(_tokenize_text())
    )
    short_items = items.filter(col("length").between(1, rule.window - 1))
    lengths = sorted(
        length for (length,) in short_items.select("length").distinct().collect()
    )
    spans = _find_window_spans(
        texts,
        items.filter(col("length") >= rule.window).drop("length"),
        rule,
        *group_cols,
    )
    return (
        spans.unionByName(
            _find_short_item_spans(texts, short_items, lengths, rule, *group_cols)
        )
        if lengths
        else spans
    )


def _find_short_item_spans(
    texts: DataFrame,
    items: DataFrame,
    lengths: list[int],
    rule: OverlapRule,
    *group_cols: str,
) -> DataFrame:
    """Find matching spans for items of the given `lengths`, all shorter than the window.

    An item that allows k substitutions is split into k + 1 segments. At least one must match exactly,
    so the segments are used as seeds.
    """
    items = materialize(items)
    masks = set()
    segment_dfs = []
    for length in lengths:
        num_segments = rule.tolerance(length) + 1
        masks.add(mask := "1" * (length // num_segments))
        seeds = _generate_seeds(items.filter(col("length") == length), [mask], rule)
        segment_dfs.append(
            seeds.filter(
                col("position").isin(*range(0, num_segments * len(mask), len(mask)))
            )
        )
    segments = materialize(
        reduce(DataFrame.union, segment_dfs)
        .selectExpr("seed", "length", "position AS shift")
        .distinct()
    )
    grouped = _explode_wildcard_patterns(
        items.withColumn("words", _tokenize_text()), rule
    ).groupBy("pattern", *group_cols)
    pattern_index = materialize(grouped.agg(F.min("item_id").alias("first_item")))

    hits = materialize(
        _with_context(
            bloom_filter_matches(
                _generate_seeds(texts, sorted(masks), rule), segments, "seed"
            ),
            rule,
        )
    )
    words = array_compact(F.slice("context", rule.window + 1 - col("shift"), "length"))
    candidates = (
        skew_join(hits, segments, "seed")
        .withColumn("words", words)
        .filter("size(words) = length")
    )
    probes = _explode_wildcard_patterns(candidates, rule).selectExpr(
        "document", "position - shift AS start", "length", "pattern"
    )
    matched_df = skew_join(
        materialize(bloom_filter_matches(probes, pattern_index, "pattern")),
        pattern_index,
        "pattern",
    )
    return matched_df.selectExpr(
        "document", *group_cols, "first_item", "start", "start + length AS end"
    )


def _explode_wildcard_patterns(sequences: DataFrame, rule: OverlapRule) -> DataFrame:
    """Emit a `pattern` for every way to replace the allowed number of `words` with wildcards.

    Two word sequences match if they share a pattern.
    """
    wildcards_json = json.dumps(
        [
            list(combinations(range(length), rule.tolerance(length)))
            for length in range(rule.window)
        ]
    )
    wildcard_sets = get(
        from_json(lit(wildcards_json), "array<array<array<int>>>"), "length"
    )
    pattern = expr(
        "array_join(transform(words, (word, at) -> if(array_contains(blanks, at), '', word)), ' ')"
    )
    return sequences.withColumn("blanks", explode(wildcard_sets)).withColumn(
        "pattern", stack(lit(1), pattern)
    )


def _find_window_spans(
    texts: DataFrame, items: DataFrame, rule: OverlapRule, *group_cols: str
) -> DataFrame:
    """Find matching spans for items that are at least as long as the window."""
    passages, hot_seeds = _build_benchmark_index(items, rule)
    grouped = passages.groupBy("seed", "expected", *group_cols)
    seed_index = materialize(grouped.agg(F.min("item_id").alias("first_item")))

    doc_seeds = _generate_seeds(texts, rule.masks, rule)
    benchmark_seeds = seed_index.select("seed").union(hot_seeds)
    hits = materialize(
        _with_context(bloom_filter_matches(doc_seeds, benchmark_seeds, "seed"), rule)
    )
    windows = materialize(
        _explode_windows(semi_join_batch(hits, hot_seeds, "seed"), rule).distinct()
    )
    window_hits = bloom_filter_matches(
        _generate_window_seeds(windows.select("context").distinct(), rule),
        seed_index,
        "seed",
    )
    probes = hits.select("seed", "context").union(
        materialize(window_hits.select("seed", "context"))
    )

    digest = unhex(md5(array_join("context", " ", ""))).alias("digest")
    verified_groups = _verified(skew_join(probes, seed_index, "seed"), rule).groupBy(
        digest, *group_cols
    )
    span_aggs = (
        F.min("first_item").alias("first_item"),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
    )
    hit_positions = (
        hits.drop("seed").unionByName(windows).select("document", "position", digest)
    )
    matched_df = skew_join(
        hit_positions, materialize(verified_groups.agg(*span_aggs)), "digest"
    )
    return matched_df.selectExpr(
        "document",
        *group_cols,
        "first_item",
        "position + start AS start",
        "position + end AS end",
    )


def _build_benchmark_index(
    items: DataFrame, rule: OverlapRule
) -> tuple[DataFrame, DataFrame]:
    """Return the seed index (`item_id`, `seed` and `expected` context) and the high-frequency (hot) seeds."""
    seeds = materialize(
        _with_context(_generate_seeds(items.distinct(), rule.masks, rule), rule)
    )
    seed_counts = materialize(seeds.groupBy("seed").count())
    seeds_with_counts = lookup_join(seeds, seed_counts, "seed")
    is_hot = col("count") > rule.crowd
    columns = "item_id", "seed", "context"

    windows = (
        _explode_windows(seeds_with_counts.filter(is_hot), rule)
        .select("item_id", "context")
        .distinct()
    )
    # Words are never empty, so a masked position counts as a substitution. Items that differ only there become equal.
    masked_context = expr(
        "transform(context, (word, at) -> if(word IS NULL OR array_contains(ones, at), word, ''))"
    )
    passages = (
        seeds_with_counts.filter(~is_hot)
        .select(*columns)
        .unionByName(
            _generate_window_seeds(windows, rule)
            .withColumn("context", masked_context)
            .select(*columns)
        )
    )
    return passages.withColumnRenamed("context", "expected"), seed_counts.filter(
        is_hot
    ).select("seed")


def _null_padding(rule: OverlapRule) -> Column:
    return array_repeat(lit(None).cast("string"), rule.window)


def _tokenize_text() -> Column:
    return matches(lower("text"), _TOKEN_PATTERN)


def _generate_seeds(
    texts: DataFrame, masks: Collection[str], rule: OverlapRule
) -> DataFrame:
    """Emit a `seed` per mask and `position`, with the text's `words` padded by a window of nulls at each end."""
    padding = _null_padding(rule)
    padded_df = texts.withColumn(
        "words", concat(padding, _tokenize_text(), padding)
    ).drop("text")
    word_count = size("words") - 2 * rule.window
    position = col("position")
    exploded_df = padded_df.withColumn(
        "position", explode(sequence(lit(0), word_count))
    )
    hashes = []
    for mask in masks:
        words = (
            get("words", position + (rule.window + offset))
            for offset in _mask_offsets(mask)
        )
        hashes.append(
            when(position + len(mask) <= word_count, xxhash64(lit(mask), *words))
        )
    return exploded_df.withColumn("seed", stack(lit(len(hashes)), *hashes)).filter(
        "seed IS NOT NULL"
    )


def _with_context(seeds: DataFrame, rule: OverlapRule) -> DataFrame:
    """Replace `words` with `context`: one window before the seed's position and one window starting at it."""
    return seeds.withColumn(
        "context", F.slice("words", col("position") + 1, 2 * rule.window)
    ).drop("words")


def _explode_windows(seeds: DataFrame, rule: OverlapRule) -> DataFrame:
    """Emit a row for each complete window that covers a seed's position.

    `position` becomes the start of the window, and `context` holds only that window's words, after null padding.
    """
    shifted_df = seeds.withColumn(
        "shift", explode(sequence(lit(0), lit(rule.window - 1)))
    )
    start = rule.window - col("shift")
    windows = shifted_df.filter(
        get("context", start).isNotNull()
        & get("context", start + rule.window - 1).isNotNull()
    )
    context = concat(_null_padding(rule), F.slice("context", start + 1, rule.window))
    return windows.withColumns(
        {"position": col("position") - col("shift"), "context": context}
    ).drop("seed", "shift")


def _generate_window_seeds(windows: DataFrame, rule: OverlapRule) -> DataFrame:
    """Emit a `seed` for every full-window mask that ignores exactly `rule.substitutions` words."""
    weight = rule.window - rule.substitutions
    masks_json = json.dumps(
        list(combinations(range(rule.window, 2 * rule.window), weight))
    )
    masked_df = windows.withColumn(
        "ones", explode(from_json(lit(masks_json), "array<array<int>>"))
    )
    words = (get("context", get("ones", i)) for i in range(weight))
    return masked_df.withColumn("seed", stack(lit(1), xxhash64("ones", *words)))


def _verified(hits: DataFrame, rule: OverlapRule) -> DataFrame:
    """Keep hits with a window that fits inside both texts and is within the substitution limit.

    `start` and `end` give the span of all such windows, relative to the seed's position.
    """
    window_size = rule.window
    max_mismatches = rule.substitutions
    mismatches = zip_with(
        "context",
        "expected",
        lambda a, b: coalesce((a != b).cast("int"), lit(rule.window)),
    )
    starts = F.filter(
        sequence(lit(1), lit(window_size)),
        lambda start: aggregate(
            F.slice("faults", start + 1, window_size), lit(0), lambda acc, x: acc + x
        )
        <= max_mismatches,
    )
    compared_df = hits.withColumn("faults", explode(array(mismatches))).withColumn(
        "starts", explode(array(starts))
    )
    span_cols = {"start": array_min("starts") - window_size, "end": array_max("starts")}
    return compared_df.filter(size("starts") > 0).withColumns(span_cols)
