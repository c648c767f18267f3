"""Helpers for locating tokenizer files and splitting texts into pieces that can be tokenized independently."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillhouse.llm.batches import from_bytes, to_bytes

# Flags the second-to-last UTF-8 byte of every non-ASCII whitespace character.
_IS_UNICODE_WHITESPACE_BYTE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])
# The probe text places each character class before and after each kind of whitespace.
_KINDS = ("a", "É", "7", ".", "'s")
_GAPS = (" ", "\n", "   ", " \n", "\n\n", "\n\t ")
_PROBE_TEXT = "".join(
    before + gap + after for before in _KINDS for gap in _GAPS for after in _KINDS
)


def get_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


class WordSplitter:
    """Applies a tokenizer's normalisation and pre-tokenization steps to split text into words."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        consumes_whitespace = any(
            token.lstrip or token.rstrip or token.content.split() != [token.content]
            for token in added_tokens
        )
        piecewise_words = [
            word
            for piece in _split_at_whitespace(pa.array([_PROBE_TEXT]))[0].to_pylist()
            for word in self.words(piece)
        ]
        self._restarts_at_blanks = (
            not consumes_whitespace and piecewise_words == self.words(_PROBE_TEXT)
        )

    def words(self, text: str) -> list[str]:
        """Return the words passed to the tokenizer's model, for a text that contains no added tokens."""
        text = (
            self._normalizer.normalize_str(text)
            if self._normalizer is not None
            else text
        )
        return (
            [word for word, _ in self._splitter.pre_tokenize_str(text)]
            if self._splitter is not None
            else [text]
        )

    def pieces(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Split texts and return the distinct pieces, each occurrence's dictionary index, and each text's offset.

        A text's tokens are the concatenation of its pieces' tokens. Most pieces repeat, so few need tokenizing.
        If tokenization is not independent across whitespace boundaries, each text is a single piece.
        """
        pieces, offsets = (
            _split_at_whitespace(texts)
            if self._restarts_at_blanks
            else (texts, np.arange(len(texts) + 1))
        )
        encoded = pieces.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy(), offsets


def _split_at_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each space or newline that is guaranteed to follow a non-whitespace character."""
    data, offsets = to_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = ((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) & (
        data[1:-1] > ord(" ")
    )
    is_boundary[2:-1] &= ~_IS_UNICODE_WHITESPACE_BYTE[data[:-2]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_bytes(data, boundaries), np.searchsorted(boundaries, offsets)
