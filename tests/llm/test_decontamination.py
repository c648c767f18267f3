"""Tests for benchmark decontamination, using a brute-force sliding window search as the reference."""

import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.llm.texts import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, generate_text
from tillhouse.llm import decontamination
from tillhouse.llm.decontamination import (
    OverlapRule,
    detect_contamination,
    drop_contaminated,
    find_overlaps,
)
from tillhouse.operators.joins import skew_join

BENCHMARK_SCHEMA = "item_id bigint, text string"


def expected_report(rows, items):
    for doc_id, text in rows:
        words = re.findall(r"\w+", (text or "").lower())
        matched_ids = set()
        covered_positions = set()
        for item_id, item_text in items:
            item_words = re.findall(r"\w+", (item_text or "").lower())
            window_size = min(13, len(item_words))
            max_substitutions = (
                2 if len(item_words) >= 13 else 1 if len(item_words) >= 7 else 0
            )
            for start in range(len(words) - window_size + 1 if window_size else 0):
                for offset in range(len(item_words) - window_size + 1):
                    if (
                        sum(
                            map(
                                str.__ne__,
                                words[start : start + window_size],
                                item_words[offset:],
                            )
                        )
                        <= max_substitutions
                    ):
                        matched_ids.add(item_id)
                        covered_positions.update(range(start, start + window_size))
        yield doc_id, bool(matched_ids), len(covered_positions), min(
            matched_ids - {None}, default=None
        ), len(matched_ids)


@pytest.mark.parametrize("rule", [OverlapRule(), OverlapRule(crowd=0)])
def test_overlaps_allow_at_most_two_substitutions_at_any_position(
    documents, frame, rule
):
    item_words = generate_text(1, 13).split()
    substitutions = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    texts = [
        ", ".join(
            "other" if i in positions else word.upper()
            for i, word in enumerate(item_words)
        )
        for positions in substitutions
    ]
    overlaps_df = find_overlaps(
        documents(enumerate(texts)),
        frame(BENCHMARK_SCHEMA, [(7, " ".join(item_words))]),
        rule,
    )
    expected = [
        (doc_id, 7, 0, 13)
        for doc_id, positions in enumerate(substitutions)
        if len(positions) <= 2
    ]
    assert_rows_equal(
        overlaps_df.select("document.place", "item_id", "start", "end"), expected
    )


@pytest.mark.parametrize("rule", [OverlapRule(), OverlapRule(crowd=1)])
def test_report_and_filter_match_brute_force(documents, frame, rule):
    items = [
        (1, generate_text(8, 15)),
        (1, generate_text(8, 15)),
        (None, generate_text(12, 7)),
        (2, None),
        (3, ""),
        (4, "two words"),
    ]
    items += [
        (5, "again " * 14),
        (6, generate_text(6, 16, vocabulary=2)),
        (7, generate_text(11, 12) + "x"),
    ]
    rows = EDGE_CASE_ROWS + [
        (100 + i, generate_text(i, 30, vocabulary=2)) for i in range(40)
    ]
    expected = list(expected_report(rows, items))
    assert_rows_equal(
        detect_contamination(documents(rows), frame(BENCHMARK_SCHEMA, items), rule),
        [report_row[:-1] for report_row in expected],
    )
    matches_df = (
        find_overlaps(documents(rows), frame(BENCHMARK_SCHEMA, items), rule)
        .select("document", "item_id")
        .distinct()
    )
    item_counts = [
        report_row[-1:]
        for report_row in dict(zip(rows, expected, strict=True)).values()
        if report_row[1]
    ]
    assert_rows_equal(
        matches_df.groupBy("document").count().select("count"), item_counts
    )
    clean_rows = [
        (*row, *CONFLICTING_COLUMNS)
        for row, report_row in zip(rows, expected, strict=True)
        if not report_row[1]
    ]
    assert_rows_equal(
        drop_contaminated(documents(rows), frame(BENCHMARK_SCHEMA, items), rule),
        clean_rows,
    )


def test_shared_template_does_not_cause_join_explosion(documents, frame, monkeypatch):
    template = generate_text(0, 14)
    num_docs = 1000
    candidate_counts = []
    original_verify = decontamination._verified
    items = [(i, f"{template} q{i} r{i} s{i}") for i in range(num_docs)]
    items += [
        (num_docs + i, f"{generate_text(0, 6)} short{i}") for i in range(num_docs)
    ]
    rows = [(i, f"a{i} {template} b{i} c{i} d{i}") for i in range(num_docs)]

    def verify_spy(hits, rule):
        candidate_counts.append(hits.count())
        return original_verify(hits, rule)

    def skew_join_spy(*args):
        join_row_counts.append((joined_df := skew_join(*args)).count())
        return joined_df

    join_row_counts = []
    monkeypatch.setattr(decontamination, "_verified", verify_spy)
    monkeypatch.setattr(decontamination, "skew_join", skew_join_spy)
    report_df = detect_contamination(documents(rows), frame(BENCHMARK_SCHEMA, items))
    assert_rows_equal(
        report_df.groupBy(report_df.columns[1:]).agg(F.count("*")),
        [(True, 16, 0, num_docs)],
    )
    assert sum(candidate_counts) < 20 * num_docs
    assert max(join_row_counts) < 20 * num_docs


def test_allowed_substitutions_scale_with_length_for_short_items(documents, frame):
    items = {
        length: [f"i{length}w{i}" for i in range(length)] for length in range(1, 13)
    }
    texts, expected = [], []
    for length, item_words in items.items():
        for positions in (
            positions
            for count in range(3)
            for positions in combinations(range(length), count)
        ):
            if len(positions) <= (1 if length >= 7 else 0):
                expected.append((len(texts), length, 1, 1 + length))
            texts.append(
                " ".join(
                    [
                        "before",
                        *(
                            "other" if i in positions else word
                            for i, word in enumerate(item_words)
                        ),
                    ]
                )
            )
        texts += [" ".join(item_words[1:]), " ".join(item_words[:-1])]
    benchmark_df = frame(
        BENCHMARK_SCHEMA,
        [(length, " ".join(item_words)) for length, item_words in items.items()],
    )
    overlaps_df = find_overlaps(documents(enumerate(texts)), benchmark_df)
    assert_rows_equal(
        overlaps_df.select("document.place", "item_id", "start", "end"), expected
    )


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="no mask survives"):
        OverlapRule(masks=("111111",))


def test_empty_tables(documents, frame):
    assert detect_contamination(
        documents([]), frame(BENCHMARK_SCHEMA, [(1, generate_text(1, 20))])
    ).isEmpty()
    assert_rows_equal(
        detect_contamination(
            documents([(1, generate_text(1, 20))]), frame(BENCHMARK_SCHEMA, [])
        ),
        [(1, False, 0, None)],
    )
