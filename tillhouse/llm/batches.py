"""Executor-side helpers that represent text batches as flat byte and word arrays."""

from collections.abc import Iterable, Iterator
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

_SPACE = 0x20
_HASH_SEED = 42
_IS_WHITESPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def rebatch(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows to bound task memory, ending each batch at the row where total `text` size reaches `max_bytes`.

    If `text` is an array of tokens, size is measured in tokens instead of bytes.
    """
    pending, remaining = [], max_bytes
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(batch["text"].type)
            else pc.binary_length
        )
        end_offsets = np.cumsum(
            length_fn(batch["text"]).fill_null(0).to_numpy() + 1, dtype=np.int64
        )
        first_row, consumed = 0, 0
        while first_row < len(end_offsets):
            last_row = min(
                int(np.searchsorted(end_offsets, consumed + remaining)),
                len(end_offsets) - 1,
            )
            pending.append(batch.slice(first_row, last_row + 1 - first_row))
            first_row = last_row + 1
            remaining = remaining - (end_offsets[last_row] - consumed)
            consumed = end_offsets[last_row]
            if remaining <= 0:
                full_batch = pa.concat_batches(pending)
                pending = []
                remaining = max_bytes
                yield full_batch
    if pending:
        yield pa.concat_batches(pending)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert contiguous segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand segment lengths into each element's segment index and its position within that segment."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - lengths_to_offsets(lengths)[segment_ids],
    )


def to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and value offsets of a string or binary column, which must not contain nulls."""
    large_binary = values.cast(pa.large_binary())
    _, offsets_buffer, data = large_binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        large_binary.offset : large_binary.offset + len(large_binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.string()
) -> pa.Array:
    """Build a string or binary column by splitting `data` at `offsets`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


class WordBatch:
    """A batch of texts split into words (sequences of non-separator bytes), indexed across the whole batch.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` has `counts[t]` words, starting at word index `offsets[t]`.
    """

    def __init__(
        self, texts: pa.Array, is_separator: np.ndarray = _IS_WHITESPACE
    ) -> None:
        self.data, text_offsets = to_bytes(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        self._outside = is_separator[self.data]
        word_boundaries = np.flatnonzero(np.diff(self._outside, prepend=True))
        self.starts = word_boundaries[0::2]
        self.ends = word_boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, text_offsets)
        self.counts = np.diff(self.offsets)

    @classmethod
    def lowered(cls, texts: pa.Array) -> Self:
        """Build a batch from lowercased texts. Only ASCII letters are lowercased."""
        return cls(pc.ascii_lower(texts))

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def spelled(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        return from_bytes(
            self.data[~self._outside], lengths_to_offsets(self.ends - self.starts)
        )

    def coded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their indices and the dictionary of distinct words."""
        encoded = self.spelled().dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def runs(
        self, start_indices: np.ndarray, lengths: np.ndarray | int
    ) -> Iterator[bytes]:
        """Iterate over the n-grams of `lengths` words starting at `start_indices`, each joined by single spaces."""
        keep_mask = ~self._outside
        keep_mask[self.ends] = True
        normalized = np.where(self._outside, np.uint8(_SPACE), self.data)[
            keep_mask
        ].tobytes()
        word_offsets = lengths_to_offsets(self.ends - self.starts + 1)
        starts = memoryview(word_offsets[start_indices])
        ends = memoryview(word_offsets[start_indices + lengths] - 1)
        return (normalized[start:end] for start, end in zip(starts, ends, strict=True))

    def run_hashes(
        self, start_indices: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Hash each n-gram from `runs` with XXH64, using the same seed as Spark's `xxhash64`."""
        hashes = (
            xxh64_intdigest(ngram, _HASH_SEED)
            for ngram in self.runs(start_indices, lengths)
        )
        return np.fromiter(hashes, np.uint64, len(start_indices))
