"""Tests for byte-pair encoding and decoding, using the tokenizers library as the reference."""

import json
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.texts import EDGE_CASE_ROWS
from tillhouse.llm.bpe import Decoder, Encoder, MergeRules, decode, encode, round_trip
from tillhouse.llm.vocabularies import get_tokenizer_path

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [
    *"aaoh!.1 \n\t\r\x1c\x85  ́ÉΣİ漢🙂",
    "  ",
    "\n\n",
    "'s",
    "ha",
    "the",
    "ing",
    "<|endoftext|>",
]


@cache
def codecs(name):
    tokenizer_json = get_tokenizer_path(name).read_text("utf-8")
    return (
        Tokenizer.from_str(tokenizer_json),
        Encoder(tokenizer_json),
        Decoder(tokenizer_json),
    )


def encode_texts(encoder, texts):
    tokens_by_piece, pieces_by_text = (
        array.to_pylist() for array in encoder.piece_tokens(pa.array(texts))
    )
    return [
        [token for piece in pieces for token in tokens_by_piece[piece]]
        for pieces in pieces_by_text
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
        min_size=1,
        max_size=6,
    )
)
def test_encode_and_decode_match_reference_tokenizer(name, texts):
    reference, encoder, decoder = codecs(name)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert encode_texts(encoder, texts) == expected
    truncated_ids = [ids[: len(ids) // 2] for ids in expected]
    decoded = decoder.texts(pa.array(expected + truncated_ids, pa.list_(pa.int32())))
    assert decoded.to_pylist() == reference.decode_batch(
        expected + truncated_ids, skip_special_tokens=False
    )


@pytest.mark.parametrize(
    ("name", "packed"),
    [
        (TOKENIZER_FILES[0], True),
        (TOKENIZER_FILES[0], False),
        (TOKENIZER_FILES[1], False),
    ],
)
def test_round_trip_handles_edge_case_rows(documents, name, packed):
    reference = codecs(name)[0]
    path = get_tokenizer_path(name)
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        ids = reference.encode(text or "", add_special_tokens=False).ids
        stored_ids = (
            b"".join(token_id.to_bytes(4, "little") for token_id in ids)
            if packed
            else ids
        )
        expected.append(
            (
                doc_id,
                len(ids),
                stored_ids,
                reference.decode(ids, skip_special_tokens=False),
            )
        )
    assert_rows_equal(
        decode(encode(documents(EDGE_CASE_ROWS), path, packed), path), expected
    )
    assert_rows_equal(round_trip(documents(EDGE_CASE_ROWS), path, packed), expected)
    assert decode(encode(documents([]), path, packed), path).isEmpty()


def test_decode_skips_null_and_unknown_ids(frame):
    tokens_df = frame("token_ids array<int>", [(None,), ([320, None, -7, 10**6, 321],)])
    assert collect_rows(
        decode(tokens_df, get_tokenizer_path(TOKENIZER_FILES[0])).select("decoded")
    ) == [("",), ("a</w> b</w>",)]


def test_encodes_whole_text_when_tokenizer_cannot_split_on_whitespace():
    config = json.loads(get_tokenizer_path(TOKENIZER_FILES[1]).read_text("utf-8"))
    config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer_json = json.dumps(config)
    text = "one\ntwo three"
    assert encode_texts(Encoder(tokenizer_json), [text]) == [
        Tokenizer.from_str(tokenizer_json).encode(text).ids
    ]


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="must come after"):
        MergeRules(
            [["ab", "c"], ["a", "b"]], {"a": 0, "b": 1, "c": 2, "ab": 3, "abc": 4}
        )
