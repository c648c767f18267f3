"""Token counting cached by content digest, so each text is tokenized only once per tokenizer version."""

import hashlib
import os
from collections.abc import Callable, Iterator
from functools import partial
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_valid_utf8, octet_length, sha2, unhex
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillhouse.llm.batches import lengths_to_offsets, rebatch
from tillhouse.llm.documents import (
    filter_selected_documents,
    document_key,
    summarize_selection,
    text_or_empty,
    working_space,
)
from tillhouse.llm.vocabularies import WordSplitter
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Table

_CACHE_KEY = ["content_digest", "tokenizer_digest"]
_COUNTS_SCHEMA = "content_digest binary, n_tokens bigint"
_CACHE_SCHEMA = f"{_COUNTS_SCHEMA}, tokenizer_digest string"
_LIBRARY_BY_EXTENSION = {".json": "tokenizers", ".model": "sentencepiece"}
_BATCH_BYTES = 2**23
_ENCODE_BATCH_BYTES = 2**16
_REMEMBERED_BYTES = 2**23

TokenCountFn = Callable[[pa.Array], np.ndarray]


def count_tokens(
    docs: DataFrame,
    tokenizer: Path,
    cache_dir: str,
    normalize: Callable[[Column], Column] = make_valid_utf8,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for every row, without BOS/EOS tokens, truncation or padding.

    `tokenizer` is a tokenizers `.json` file or a sentencepiece `.model` file. Texts are hashed and tokenized
    after `normalize`, which by default only repairs invalid UTF-8; null and empty texts have 0 tokens.
    For each digest missing from the cache in `cache_dir`, one text is tokenized and its count is appended.
    Only digests are joined to the cache, and a run with no cache misses scans the texts just once.
    """
    library = _LIBRARY_BY_EXTENSION[tokenizer.suffix]
    model = tokenizer.read_bytes()
    tokenizer_digest = hashlib.sha256(
        f"{library} {version(library)}\n".encode() + model
    ).hexdigest()
    cache = Table(docs.sparkSession, f"{cache_dir}/{tokenizer_digest}", _CACHE_SCHEMA)
    text = normalize(text_or_empty())
    content_digest = unhex(sha2(text, 256)).alias("content_digest")
    n_bytes = octet_length(text_or_empty()).cast("bigint").alias("n_bytes")
    digests = materialize(
        docs.select(
            "doc_id",
            document_key(),
            n_bytes,
            content_digest,
            lit(tokenizer_digest).alias("tokenizer_digest"),
        )
    )

    with working_space(docs.sparkSession):
        distinct_digests = digests.groupBy(_CACHE_KEY).agg(
            F.min("document").alias("document")
        )
        cache_misses = materialize(
            distinct_digests.join(cache.read(), _CACHE_KEY, "left_anti").select(
                "document"
            )
        )
        if not cache_misses.isEmpty():
            flagged = digests.select("document").join(
                cache_misses.withColumn("missed", lit(True)), "document", "left"
            )
            selection = materialize(
                summarize_selection(flagged, col("missed").isNotNull())
            )
            texts = filter_selected_documents(
                docs.select("doc_id", "text"), selection
            ).select(content_digest, text.alias("text"))
            new_counts = texts.mapInArrow(
                partial(_count_batches, library, model), _COUNTS_SCHEMA
            )
            cache.append(
                new_counts.withColumn("tokenizer_digest", lit(tokenizer_digest))
            )

    # Deduplicate, since concurrent runs with the same cache miss each append an entry.
    counts = (
        cache.read().groupBy("content_digest").agg(F.min("n_tokens").alias("n_tokens"))
    )
    return lookup_join(digests, counts, "content_digest").select(
        "doc_id", "n_bytes", "n_tokens"
    )


def _count_batches(
    library: str, model: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    count_fn = (
        _make_tokenizers_counter(model)
        if library == "tokenizers"
        else _make_sentencepiece_counter(model)
    )
    for batch in rebatch(batches, _BATCH_BYTES):
        yield pa.record_batch(
            {
                "content_digest": batch["content_digest"],
                "n_tokens": count_fn(batch["text"]),
            }
        )


def _make_tokenizers_counter(model: bytes) -> TokenCountFn:
    """Build a counter that uses the tokenizers library to encode only pieces missing from a per-task cache.

    When the cache exceeds its size limit, the newer half is evicted, since frequent pieces tend to appear early.
    """
    # Disable parallelism: a task has one core, and each tokenizer thread would keep its own cache.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    splitter, encode = WordSplitter(tokenizer), partial(
        tokenizer.encode_batch_fast, add_special_tokens=False
    )
    cached_pieces, token_counts = pa.array([], pa.string()), np.zeros(0, np.int64)

    def count_batch_tokens(texts: pa.Array) -> np.ndarray:
        nonlocal cached_pieces, token_counts
        while len(cached_pieces) and cached_pieces.nbytes > _REMEMBERED_BYTES:
            cached_pieces = cached_pieces[: len(cached_pieces) // 2]
        distinct_pieces, indices, offsets = splitter.pieces(texts.cast(pa.string()))
        num_cached, encoded = (
            len(cached_pieces),
            pa.concat_arrays([cached_pieces, distinct_pieces]).dictionary_encode(),
        )
        cached_pieces, cache_indices = (
            encoded.dictionary,
            encoded.indices.to_numpy()[num_cached:],
        )
        token_counts = np.append(
            token_counts[:num_cached],
            _encoded_lengths(encode, cached_pieces[num_cached:]),
        )
        return np.diff(
            lengths_to_offsets(token_counts[cache_indices][indices])[offsets]
        )

    return count_batch_tokens


def _make_sentencepiece_counter(model: bytes) -> TokenCountFn:
    return partial(
        _encoded_lengths,
        partial(SentencePieceProcessor(model_proto=model).encode, num_threads=1),
    )


def _encoded_lengths(
    encode: Callable[[list[str]], list], texts: pa.Array
) -> np.ndarray:
    """Count each text's tokens in small batches to limit memory, as encodings are much larger than their texts."""
    batches = rebatch([pa.record_batch({"text": texts})], _ENCODE_BATCH_BYTES)
    text_lists = (
        batch["text"].to_numpy(zero_copy_only=False).tolist() for batch in batches
    )
    return np.fromiter(
        (len(tokens) for text_list in text_lists for tokens in encode(text_list)),
        np.int64,
        len(texts),
    )
