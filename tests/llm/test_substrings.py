"""Tests for substring deduplication against a brute-force sliding-window reference."""

import pytest

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    place,
    generate_text,
    split_words,
)
from tillhouse.llm import substrings
from tillhouse.llm.substrings import RepeatRule, remove_repeats, find_repeated_spans


def expected_words(rows, window_size):
    seen, results = set(), {}
    for row in sorted(set(rows), key=lambda row: place(row[0])):
        words, removed = split_words(row[1]), set()
        for start in range(len(words) - window_size + 1):
            window = tuple(words[start : start + window_size])
            if window in seen:
                removed.update(range(start, start + window_size))
            seen.add(window)
        results[row] = (
            row[0],
            [word for i, word in enumerate(words) if i not in removed],
            *CONFLICTING_COLUMNS,
            len(removed),
        )
    return [results[row] for row in rows]


def collect_remaining_words(cleaned_df):
    return [
        (doc_id, split_words(text), *rest)
        for doc_id, text, *rest in collect_rows(cleaned_df)
    ]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_handles_edge_case_rows_and_empty_input(documents, rows):
    assert_rows_equal(
        collect_remaining_words(remove_repeats(documents(rows))),
        expected_words(rows, 20),
    )


@pytest.mark.parametrize(
    "rule",
    [
        RepeatRule(12, 3),
        RepeatRule(12, 6, 40),
        RepeatRule(12, 12),
        RepeatRule(12, 1, 1),
    ],
)
def test_handles_dense_overlaps_across_batches_and_skewed_anchors(
    documents, monkeypatch, rule
):
    monkeypatch.setattr(substrings, "_BATCH_BYTES", 2000)
    rows = [(i, generate_text(i, i, vocabulary=2)) for i in range(110)]
    assert_rows_equal(
        collect_remaining_words(remove_repeats(documents(rows), rule)),
        expected_words(rows, rule.min_words),
    )


def test_repeated_spans_are_maximal_and_remaining_whitespace_is_preserved(documents):
    passage = generate_text(1, 55)
    short_passage = generate_text(2, 19)
    rows = [
        (1, f" {passage}\n{short_passage} "),
        (2, f"a\tb {passage.replace(' ', '  ')}\n\nc {short_passage}"),
        (3, None),
    ]
    spans_df = find_repeated_spans(documents(rows)).select("document.place", "spans")
    assert_rows_equal(spans_df, [(2, [{"start": 2, "end": 57}])])
    cleaned_df = remove_repeats(documents(rows)).select("doc_id", "text")
    assert_rows_equal(cleaned_df, [rows[0], (2, f"a\tb\n\nc {short_passage}"), rows[2]])
