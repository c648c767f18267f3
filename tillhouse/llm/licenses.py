"""Detect license notices with an exact set-similarity join, using only DataFrame functions.

See Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). Containment is the fraction
of a template's distinct words that appear in a block of text. The join uses prefix filtering: with words sorted by
ascending corpus frequency, a block and a template that meet the threshold must share a word in their prefixes.
"""

import math
import re
import string
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    exists,
    explode,
    flatten,
    inline,
    least,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from tillhouse.llm.documents import document_key, matches, text_or_empty, working_space
from tillhouse.sources.scratch import materialize

# Phrases that name a license explicitly, mapped to their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Pairs of (label, text), where the text is a sentence from the license's published notice or a common citation.
TEMPLATES = (
    (
        "agpl",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
    ),
    ("all-rights-reserved", "All rights reserved"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    ("cc-by", "Licensed under CC BY 4.0"),
    (
        "cc-by",
        "licensed under a Creative Commons Attribution 4.0 International License",
    ),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    (
        "cc-by-nc",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    (
        "cc-by-sa",
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    ("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    ("gpl", "licensed under the GNU General Public License"),
    (
        "gpl",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
    ),
    (
        "lgpl",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
    ),
    ("mit", "Released under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)
DEFAULT_CONTAINMENT = 0.85

Templates = Sequence[tuple[str, str]]

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A block ends at an empty line, or at a line that ends a sentence, so a line-wrapped notice is not split.
_BLOCK_END_PATTERN = r"[.!?\n][ \t\r]*+\n"


def scan_licenses(
    docs: DataFrame,
    templates: Templates = TEMPLATES,
    containment: float = DEFAULT_CONTAINMENT,
    phrases: Mapping[str, str] = PHRASES,
) -> DataFrame:
    """Return one row per row of `docs`, listing the licenses it names or quotes.

    Words are runs of digits, a-z, lowercased A-Z and non-ASCII characters. `n_base` counts the occurrences of
    `phrases`, `first_word` and `last_word` are the first and last start positions (null if none), and `base_labels`
    lists their labels. `labels` adds the label of every template that matches a block, and `score` is the highest
    containment among them. A text with neither, including a null or empty one, has empty labels and score 0.

    A template adds no label if a better match subsumes it, as happens to the GPL template in an LGPL notice.
    A template that is quoted verbatim always adds its label.
    """
    parsed = _parse_blocks(docs).withColumn("words", flatten("blocks"))
    positions = [
        _phrase_positions(_tokenize(phrase), label) for phrase, label in phrases.items()
    ]
    mentions = flatten(
        array(*positions).cast("array<array<struct<start:bigint,label:string>>>")
    )
    with working_space(docs.sparkSession) as persist:
        metric_cols = size("words").cast("bigint").alias("n_words"), mentions.alias(
            "mentions"
        )
        template_cols = _exact_match_labels(templates), _filter_to_template_words(
            templates
        )
        scanned = materialize(
            parsed.select("doc_id", "document", *metric_cols, *template_cols)
        )
        block_matches = _drop_subsumed_matches(
            _containment_join(scanned, templates, containment)
        )
        doc_matches = block_matches.groupBy("document").agg(
            collect_set("label").alias("quoted"), F.max("containment").alias("score")
        )
        return persist(
            scanned.join(doc_matches, "document", "left").select(
                "doc_id",
                "n_words",
                size("mentions").cast("bigint").alias("n_base"),
                array_min("mentions.start").alias("first_word"),
                array_max("mentions.start").alias("last_word"),
                _format_labels(col("mentions.label")).alias("base_labels"),
                _format_labels(
                    concat("mentions.label", "verbatim", coalesce("quoted", array()))
                ).alias("labels"),
                coalesce("score", lit(0.0)).alias("score"),
            )
        )


def find_matching_blocks(
    docs: DataFrame,
    templates: Templates = TEMPLATES,
    containment: float = DEFAULT_CONTAINMENT,
) -> DataFrame:
    """Return `doc_id`, `block`, `template`, `label` and `containment` for every pair that meets the threshold.

    Blocks and templates are numbered from 0. Matches from duplicate rows are deduplicated.
    """
    with working_space(docs.sparkSession) as persist:
        scanned = materialize(
            _parse_blocks(docs).select(
                "doc_id", "document", _filter_to_template_words(templates)
            )
        )
        block_matches = _containment_join(scanned, templates, containment).distinct()
        return persist(
            block_matches.select("doc_id", "block", "template", "label", "containment")
        )


def _tokenize(text: str) -> list[str]:
    return re.findall(
        _WORD_PATTERN,
        text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)),
    )


def _build_vocabulary(templates: Templates) -> list[str]:
    return sorted({word for _, text in templates for word in _tokenize(text)})


def _parse_blocks(docs: DataFrame) -> DataFrame:
    # `lower` is much faster than `translate` but also changes non-ASCII letters, so use it only on ASCII text.
    text = text_or_empty()
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    lowercased = when(length(text) == octet_length(text), lower(text)).otherwise(
        translated
    )
    blocks = transform(
        split(lowercased, _BLOCK_END_PATTERN),
        lambda block: matches(block, _WORD_PATTERN),
    )
    return docs.select("doc_id", document_key(), blocks.alias("blocks"))


def _filter_to_template_words(templates: Templates) -> Column:
    """Reduce each block to its distinct words in the template vocabulary. Other words cannot add to an overlap."""
    vocabulary = _build_vocabulary(templates)
    sets = transform(
        "blocks",
        lambda block: array_distinct(
            F.filter(block, lambda word: word.isin(vocabulary))
        ),
    )
    return sets.alias("blocks")


def _phrase_positions(phrase: list[str], label: str) -> Column:
    """Find the start positions of a phrase in `words`. Only texts that contain its first word are searched."""
    last_start = when(array_contains("words", phrase[0]), size("words")).otherwise(0)
    candidates = sequence(lit(0), last_start)
    starts = F.filter(
        candidates,
        lambda start: F.slice("words", start + 1, len(phrase)) == lit(phrase),
    )
    return transform(starts, lambda start: struct(start.alias("start"), lit(label)))


def _exact_match_labels(templates: Templates) -> Column:
    """Return the labels of templates quoted verbatim in a block, among those that are a proper subset of another.

    Word sets cannot distinguish a block with both notices from a block with only the longer one.
    """

    def is_quoted(words: list[str]) -> Column:
        padding = lit("")
        phrase = f" {' '.join(words)} "
        candidates = F.filter(
            "blocks", lambda block: array_contains(block, max(words, key=len))
        )
        return exists(
            candidates,
            lambda block: concat_ws(" ", padding, block, padding).contains(phrase),
        )

    parsed = [(label, words) for label, text in templates if (words := _tokenize(text))]
    subsets = [
        (label, words)
        for label, words in parsed
        if any(set(words) < set(other) for _, other in parsed)
    ]
    labels = array(*(when(is_quoted(words), label) for label, words in subsets)).cast(
        "array<string>"
    )
    return array_compact(labels).alias("verbatim")


def _drop_subsumed_matches(block_matches: DataFrame) -> DataFrame:
    """Drop matches whose `matched` words all belong to a better match in the same block.

    Matches are ranked by containment, then by overlap size. A block has at most one match per template.
    """

    def is_subsumed(match: Column) -> Column:
        def subsumes(other: Column) -> Column:
            return (other["fit"] > match["fit"]) & (
                size(array_except(match["matched"], other["matched"])) == 0
            )

        return exists("matches", subsumes)

    entry = struct("label", "matched", struct("containment", "shared").alias("fit"))
    blocks = block_matches.groupBy("document", "block").agg(
        collect_set(entry).alias("matches")
    )
    filtered = blocks.select(
        "document", inline(F.filter("matches", lambda match: ~is_subsumed(match)))
    )
    return filtered.select("document", "label", "fit.containment")


def _format_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")


def _containment_join(
    scanned: DataFrame, templates: Templates, containment: float
) -> DataFrame:
    """Join blocks to the templates that meet the `containment` threshold, using prefix, length and position filters.

    A word's rank is its position in the template vocabulary, sorted by descending frequency across all blocks.
    """
    if (
        not 0 < containment <= 1
        or not templates
        or not all(_tokenize(text) for _, text in templates)
    ):
        raise ValueError(
            "containment must be above 0 and at most 1, and there must be templates, all with words"
        )
    blocks = scanned.select(
        "doc_id", "document", posexplode("blocks").alias("block", "words")
    )
    frequency = dict(blocks.select(explode("words")).groupBy("col").count().collect())
    ranked_words = sorted(
        _build_vocabulary(templates), key=lambda word: -frequency.get(word, 0)
    )

    def to_sorted_ranks(words: Column | str) -> Column:
        return sort_array(
            transform(words, lambda word: array_position(lit(ranked_words), word)),
            asc=False,
        )

    def explode_prefix(ranks_col: str, min_overlap: Column | int) -> Column:
        return posexplode(F.slice(ranks_col, 1, size(ranks_col) - min_overlap + 1))

    word_sets = [sorted(set(_tokenize(text))) for _, text in templates]
    min_overlaps = [
        math.ceil(Fraction(str(containment)) * len(words)) for words in word_sets
    ]
    rows = [
        struct(lit(template_id), lit(label), lit(words), lit(min_overlap))
        for template_id, ((label, _), words, min_overlap) in enumerate(
            zip(templates, word_sets, min_overlaps, strict=True)
        )
    ]
    index = scanned.sparkSession.range(1, numPartitions=1).select(inline(array(*rows)))
    index = index.toDF("template", "label", "wanted", "needed").withColumn(
        "wanted", to_sorted_ranks("wanted")
    )
    index = index.select(
        "*", explode_prefix("wanted", col("needed")).alias("wanted_at", "rank")
    )
    probes = blocks.filter(size("words") >= min(min_overlaps)).withColumn(
        "held", to_sorted_ranks("words")
    )
    probes = probes.select(
        "*", explode_prefix("held", min(min_overlaps)).alias("held_at", "rank")
    )

    length_filter = size("held") >= col("needed")
    position_filter = least(
        size("held") - col("held_at"), size("wanted") - col("wanted_at")
    ) >= col("needed")
    candidates = probes.join(broadcast(index), "rank").filter(
        length_filter & position_filter
    )
    overlaps = candidates.withColumn("matched", array_intersect("held", "wanted"))
    verified = overlaps.withColumn("shared", size("matched")).filter("shared >= needed")
    score = (col("shared") / size("wanted")).alias("containment")
    return verified.select(
        "doc_id", "document", "block", "template", "label", "matched", "shared", score
    )
