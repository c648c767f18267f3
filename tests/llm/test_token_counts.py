"""Tests for token counting and the token count cache."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import lower
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.compare import assert_rows_equal
from tests.llm.texts import EDGE_CASE_ROWS
from tillhouse.llm import token_counts
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.vocabularies import get_tokenizer_path

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"


def expected_counts(name, rows):
    path = str(get_tokenizer_path(name))
    texts = [text or "" for _, text in rows]
    if name == PIECES:
        encoded = SentencePieceProcessor(model_file=path).encode(texts)
    else:
        encoded = Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    return [
        (row[0], len(text.encode()), len(tokens))
        for row, text, tokens in zip(rows, texts, encoded, strict=True)
    ]


def count_cached_rows(spark, cache_dir):
    return spark.read.parquet(str(cache_dir), recursiveFileLookup=True).count()


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL, PIECES])
def test_counts_match_reference_tokenizer_and_each_text_is_cached_once(
    spark, documents, tmp_path, name
):
    assert_rows_equal(
        count_tokens(
            documents(EDGE_CASE_ROWS), get_tokenizer_path(name), str(tmp_path)
        ),
        expected_counts(name, EDGE_CASE_ROWS),
    )
    assert count_cached_rows(spark, tmp_path) == len(
        {text or "" for _, text in EDGE_CASE_ROWS}
    )


def test_cache_appends_only_misses_and_is_isolated_per_tokenizer(
    spark, documents, tmp_path
):
    old_rows = [(1, "Old Text"), (2, "Another")]
    new_rows = [(3, "Old Text"), (4, "New  Text")]
    runs = (
        (BYTE_LEVEL, old_rows, 2),
        (BYTE_LEVEL, new_rows, 3),
        (BYTE_LEVEL, old_rows + new_rows, 3),
        (WORD_LEVEL, new_rows, 5),
    )
    for name, rows, expected_cache_size in runs:
        assert_rows_equal(
            count_tokens(documents(rows), get_tokenizer_path(name), str(tmp_path)),
            expected_counts(name, rows),
        )
        assert count_cached_rows(spark, tmp_path) == expected_cache_size


def test_texts_equal_after_normalization_share_cache_entry(spark, documents, tmp_path):
    counts_df = count_tokens(
        documents([(1, "hello"), (2, "HELLO")]),
        get_tokenizer_path(BYTE_LEVEL),
        str(tmp_path),
        lower,
    )
    assert_rows_equal(counts_df, [(1, 5, 1), (2, 5, 1)])
    assert count_cached_rows(spark, tmp_path) == 1


@pytest.mark.parametrize("remembered_bytes", [2**23, 200, 0])
def test_counts_are_independent_of_task_cache_size(monkeypatch, remembered_bytes):
    monkeypatch.setattr(token_counts, "_REMEMBERED_BYTES", remembered_bytes)
    count_batch = token_counts._make_tokenizers_counter(
        get_tokenizer_path(BYTE_LEVEL).read_bytes()
    )
    rows = EDGE_CASE_ROWS * 2
    actual_counts = [count_batch(pa.array([text or ""]))[0] for _, text in rows]
    assert actual_counts == [
        num_tokens for _, _, num_tokens in expected_counts(BYTE_LEVEL, rows)
    ]


def test_handles_empty_input(documents, tmp_path):
    assert count_tokens(
        documents([]), get_tokenizer_path(BYTE_LEVEL), str(tmp_path)
    ).isEmpty()
