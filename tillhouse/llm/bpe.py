"""Byte-pair encoding (BPE) using an index of pair occurrences, and the corresponding decoding.

Merges are vectorized across words. Each task concatenates the distinct words in its partition, indexes the
positions of every mergeable pair by rank, and applies each rank to all its positions at once, in ascending
order. A merge changes only the two adjacent pairs, which are then indexed under later ranks.
"""

import heapq
import json
import re
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.types import ArrayType, BinaryType, IntegerType
from tokenizers import Tokenizer

from tillhouse.llm.batches import from_bytes, lengths_to_offsets, rebatch, to_bytes
from tillhouse.llm.documents import configure_arrow_batch_size, text_or_empty
from tillhouse.llm.vocabularies import WordSplitter

# Partitions above this size are indexed in chunks. Tokens are emitted in much smaller batches.
_INDEX_BYTES = 2**23
_OUTPUT_BYTES = 2**20
_SPLIT_BYTES = 2**18
_NO_SYMBOL = -1
# Bytes that a byte-level vocabulary maps to their own code point. The rest map to code points from 256 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def encode(docs: DataFrame, tokenizer_path: Path, packed: bool = False) -> DataFrame:
    """Return `doc_id`, `n_tokens` and `token_ids` for each row, matching the tokenizers library's BPE output.

    Special tokens are not added, but are recognised if they appear in the text. Null and empty texts produce no
    tokens. The ids are an integer array or, if `packed`, a binary value of little-endian 32-bit integers.
    """
    return _encode_documents(
        docs, Encoder(tokenizer_path.read_text("utf-8")), None, packed
    )


def round_trip(
    docs: DataFrame, tokenizer_path: Path, packed: bool = False
) -> DataFrame:
    """Encode and decode in a single pass to avoid sending the ids to a second Python worker."""
    tokenizer_json = tokenizer_path.read_text("utf-8")
    return _encode_documents(
        docs, Encoder(tokenizer_json), Decoder(tokenizer_json), packed
    )


def decode(encoded_df: DataFrame, tokenizer_path: Path) -> DataFrame:
    """Decode `token_ids`, packed or unpacked, into a new `decoded` column, preserving special tokens.

    Null and out-of-vocabulary ids are skipped. A null array decodes to an empty string.
    """
    decoder = Decoder(tokenizer_path.read_text("utf-8"))

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in rebatch(
            (pa.record_batch({"text": ids}) for ids in batches), _OUTPUT_BYTES
        ):
            yield decoder.texts(batch["text"])

    return encoded_df.withColumn(
        "decoded", arrow_udf(decode_batches, "string")("token_ids")
    )


class MergeRules:
    """BPE merge table: rank `r` merges the pair (`left[r]`, `right[r]`) into `merged[r]`."""

    def __init__(self, rules: list[list[str]], ids: dict[str, int]) -> None:
        table = np.array(
            [(ids[left], ids[right], ids[left + right]) for left, right in rules],
            np.int32,
        )
        self.left, self.right, self.merged = table.reshape(-1, 3).T
        ranks = np.arange(len(rules))
        last_producer_rank = np.full(max(ids.values()) + 1, -1)
        np.maximum.at(last_producer_rank, self.merged, ranks)
        if (
            np.maximum(last_producer_rank[self.left], last_producer_rank[self.right])
            >= ranks
        ).any():
            raise ValueError(
                "every merge must come after the merges that make its two parts"
            )
        pair_keys = np.append(self._pair(self.left, self.right), np.iinfo(np.int64).max)
        self._ranks = np.argsort(pair_keys)
        self._pairs = pair_keys[self._ranks]

    def ranks(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a boolean mask of the pairs that have a merge rule, and the ranks of those rules."""
        pair_keys = self._pair(left, right)
        indices = np.searchsorted(self._pairs, pair_keys)
        has_rule = self._pairs[indices] == pair_keys
        return has_rule, self._ranks[indices[has_rule]]

    @staticmethod
    def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right


class PairIndex:
    """A doubly linked list of the symbols in all words, with mergeable pair positions indexed by rank.

    Entries invalidated by a merge stay in the index and are skipped when their rank is processed.
    """

    def __init__(
        self, merges: MergeRules, symbols: np.ndarray, offsets: np.ndarray
    ) -> None:
        self._merges = merges
        # Insert a sentinel before and after each word so that no pair crosses a word boundary.
        self._symbols = np.insert(symbols, offsets, _NO_SYMBOL)
        self._gaps = offsets + np.arange(len(offsets))
        positions = np.arange(len(self._symbols), dtype=np.int32)
        self._next = positions + 1
        self._previous = positions - 1
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active_ranks: list[int] = []
        self._list(positions[:-1])

    def merged(self) -> tuple[np.ndarray, np.ndarray]:
        """Merge until no rule applies, then return the tokens and each word's offset into them."""
        while self._active_ranks:
            self._apply(heapq.heappop(self._active_ranks))
        token_positions = np.flatnonzero(self._symbols != _NO_SYMBOL)
        return self._symbols[token_positions], np.searchsorted(
            token_positions, self._gaps
        )

    def _list(self, positions: np.ndarray) -> None:
        has_rule, ranks = self._merges.ranks(
            self._symbols[positions], self._symbols[self._next[positions]]
        )
        order = np.argsort(ranks)
        ranks = ranks[order]
        positions = positions[has_rule][order]
        starts = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)], strict=False
        ):
            if rank not in self._positions:
                heapq.heappush(self._active_ranks, rank)
            self._positions.setdefault(rank, []).append(positions[start:end])

    def _apply(self, rank: int) -> None:
        left = self._merges.left[rank]
        right = self._merges.right[rank]
        positions = np.concatenate(self._positions.pop(rank))
        positions = positions[
            (self._symbols[positions] == left)
            & (self._symbols[self._next[positions]] == right)
        ]
        # Only a pair of identical symbols can overlap itself or be indexed twice, once from each side.
        if left == right:
            positions = self._alternate(np.unique(positions))
        if len(positions):
            right_positions = self._next[positions]
            self._symbols[positions], self._symbols[right_positions] = (
                self._merges.merged[rank],
                _NO_SYMBOL,
            )
            self._next[positions] = self._next[right_positions]
            self._previous[self._next[positions]] = positions
            self._list(np.concatenate([self._previous[positions], positions]))

    def _alternate(self, positions: np.ndarray) -> np.ndarray:
        """Select every other pair in each run of a repeated symbol, left to right, so that merges do not overlap."""
        indices = np.arange(len(positions))
        is_run_start = self._previous[positions] != np.roll(positions, 1)
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]


class Encoder:
    """Batch BPE encoder. Uses the tokenizer file's normaliser and pre-tokenizer, then applies the merges itself."""

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        unsupported_options = (
            "dropout",
            "unk_token",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        if model["type"] != "BPE" or any(map(model.get, unsupported_options)):
            raise ValueError(
                f"the model must be BPE, without {', '.join(unsupported_options)}"
            )
        if any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        ):
            raise ValueError("added tokens must be matched literally")
        ids = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self._merges = MergeRules(
            [
                rule.split(" ") if isinstance(rule, str) else rule
                for rule in model["merges"]
            ],
            ids,
        )
        self._inner_ids = _build_char_id_lookup(ids, "")
        self._final_ids = _build_char_id_lookup(ids, suffix)
        self._splitter = WordSplitter(Tokenizer.from_str(tokenizer_json))
        self._added_ids = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._added_ids, key=len, reverse=True)
        self._added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def piece_tokens(self, texts: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
        """Return the token ids for each distinct text piece, and the piece indices for each text."""
        unique_pieces, indices, offsets = self._splitter.pieces(texts)
        batches = rebatch([pa.record_batch({"text": unique_pieces})], _SPLIT_BYTES)
        symbol_batches = [
            self._spell(batch["text"].to_pylist()) for batch in batches
        ] or [self._spell([])]
        symbols, word_lengths, word_counts = map(
            np.concatenate, zip(*symbol_batches, strict=True)
        )
        tokens, word_offsets = PairIndex(
            self._merges, symbols, lengths_to_offsets(word_lengths)
        ).merged()
        return _make_list_array(
            word_offsets[lengths_to_offsets(word_counts)], tokens
        ), _make_list_array(offsets, indices)

    def _spell(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the unmerged symbol ids, the symbol count per word and the word count per piece."""
        words, added_id_by_index, piece_ends = [], {}, []
        for piece in pieces:
            for segment in self._added.split(piece):
                if segment in self._added_ids:
                    added_id_by_index[len(words)] = self._added_ids[segment]
                    words.append(segment[0])
                else:
                    words += filter(None, self._splitter.words(segment))
            piece_ends.append(len(words))
        offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64, len(words)))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        symbols = self._inner_ids.take(code_points, mode="clip")
        symbols[offsets[1:] - 1] = self._final_ids.take(
            code_points[offsets[1:] - 1], mode="clip"
        )
        symbols[offsets[list(added_id_by_index)]] = list(added_id_by_index.values())
        in_vocab = symbols != _NO_SYMBOL
        return (
            symbols[in_vocab],
            np.diff(lengths_to_offsets(in_vocab)[offsets]),
            np.diff(np.array([0, *piece_ends])),
        )


class Decoder:
    """Batch token decoder. Uses byte-level decoding, or joins tokens with spaces if no decoder is configured."""

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        decoder_type = (spec["decoder"] or {}).get("type")
        if decoder_type not in (None, "ByteLevel"):
            raise ValueError(f"there is no support for a {decoder_type} decoder")
        self._is_byte_level = decoder_type is not None
        id_to_token = {
            token_id: token for token, token_id in spec["model"]["vocab"].items()
        }
        id_to_token |= {token["id"]: token["content"] for token in spec["added_tokens"]}
        unprintable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        byte_map = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
            chr(256 + i): b for i, b in enumerate(unprintable)
        }
        token_bytes: list[bytes | None] = [None] * (max(id_to_token) + 1)
        for token_id, token in id_to_token.items():
            is_byte_encoded = self._is_byte_level and byte_map.keys() >= set(token)
            token_bytes[token_id] = (
                bytes(map(byte_map.get, token)) if is_byte_encoded else token.encode()
            )
        self._spellings = pa.array(token_bytes, pa.binary())

    def texts(self, token_ids: pa.Array) -> pa.Array:
        """Decode each sequence of ids, given as an array or as packed bytes, to text."""
        if pa.types.is_nested(token_ids.type):
            ids = token_ids.flatten().fill_null(_NO_SYMBOL).to_numpy()
            offsets = lengths_to_offsets(
                pc.list_value_length(token_ids).fill_null(0).to_numpy()
            )
        else:
            data, byte_offsets = to_bytes(token_ids.fill_null(b""))
            ids, offsets = data.view("<i4"), byte_offsets // 4
        tokens = self._spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._spellings)))
        )
        if tokens.null_count:
            offsets = lengths_to_offsets(tokens.is_valid().to_numpy(False))[offsets]
            tokens = tokens.drop_null()
        if not self._is_byte_level:
            return pc.binary_join(_make_list_array(offsets, tokens), b" ").view(
                pa.string()
            )
        joined = pc.binary_join(_make_list_array(offsets, tokens), b"")
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def _build_char_id_lookup(ids: dict[str, int], suffix: str) -> np.ndarray:
    """Map each code point to the token id of that character plus `suffix`. The last entry is the unknown fallback."""
    char_ids = {
        ord(token[0]): token_id
        for token, token_id in ids.items()
        if token and token[1:] == suffix
    }
    table = np.full(max(char_ids, default=0) + 2, _NO_SYMBOL, np.int32)
    table[list(char_ids)] = list(char_ids.values())
    return table


def _make_list_array(
    offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _encode_documents(
    docs: DataFrame, encoder: Encoder, decoder: Decoder | None, packed: bool
) -> DataFrame:
    configure_arrow_batch_size(docs.sparkSession)
    texts = docs.select("doc_id", make_valid_utf8(text_or_empty()).alias("text"))
    schema = texts.drop("text").schema.add("n_tokens", "long")
    schema.add("token_ids", BinaryType() if packed else ArrayType(IntegerType()))
    if decoder:
        schema.add("decoded", "string")
    return texts.mapInArrow(partial(_encode_batches, encoder, decoder, packed), schema)


def _encode_batches(
    encoder: Encoder,
    decoder: Decoder | None,
    packed: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, _INDEX_BYTES):
        piece_tokens, piece_indices = encoder.piece_tokens(batch["text"])
        for chunk in rebatch(
            [batch.append_column("pieces", piece_indices)], _OUTPUT_BYTES
        ):
            chunk_tokens = piece_tokens.take(chunk["pieces"].flatten())
            offsets = chunk_tokens.offsets.to_numpy()[
                lengths_to_offsets(chunk["pieces"].value_lengths().to_numpy())
            ]
            ids = chunk_tokens.flatten().to_numpy().astype("<i4")
            ids_col = (
                from_bytes(ids.view(np.uint8), 4 * offsets, pa.binary())
                if packed
                else _make_list_array(offsets, ids)
            )
            token_counts = np.diff(offsets).astype(np.int64)
            output_batch = pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_tokens": token_counts,
                    "token_ids": ids_col,
                }
            )
            yield (
                output_batch.append_column("decoded", decoder.texts(ids_col))
                if decoder
                else output_batch
            )
