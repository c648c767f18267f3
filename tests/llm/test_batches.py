"""Tests for word splitting and rebatching of Arrow text batches."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import split_words
from tillhouse.llm.batches import WordBatch, rebatch

TEXTS = st.lists(st.text("ab é\n\t\x1c ", max_size=12), min_size=1, max_size=8)


@settings(deadline=None)
@given(TEXTS)
def test_splits_words_on_ascii_whitespace_only(texts):
    words = WordBatch(pa.array(["sliced off", *texts])[1:])
    expected = [split_words(text) for text in texts]
    codes, vocabulary = words.coded()
    assert words.counts.tolist() == list(map(len, expected))
    assert vocabulary.take(codes).to_pylist() == sum(expected, [])
    non_empty_indices = np.flatnonzero(words.counts)
    spans = words.runs(
        words.offsets[non_empty_indices], words.counts[non_empty_indices]
    )
    assert [span.decode() for span in spans] == [
        " ".join(text_words) for text_words in expected if text_words
    ]


@settings(deadline=None)
@given(st.lists(TEXTS, max_size=4), st.integers(1, 30))
def test_rebatch_preserves_rows_and_limits_batch_size(text_batches, max_bytes):
    input_batches = (pa.record_batch({"text": texts}) for texts in text_batches)
    output_batches = [
        batch["text"].to_pylist() for batch in rebatch(input_batches, max_bytes)
    ]
    assert sum(output_batches, []) == sum(text_batches, [])
    assert all(
        len("".join(texts[:-1]).encode()) < max_bytes for texts in output_batches
    )
