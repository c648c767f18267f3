"""Score documents with a recurrent language model trained on the corpus itself.

The most frequent words, as many as it takes to cover most of the training tokens, each get a dedicated symbol.
Every other word is predicted through the class of its two-character suffix, and within that class by its count,
so the model covers the corpus's whole vocabulary.
"""

import math
from collections.abc import Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    length,
    lit,
    log10,
    pmod,
    right,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillhouse.functions.hashing import DEFAULT_SEED, hash_to_bucket
from tillhouse.llm.batches import (
    WordBatch,
    from_bytes,
    lengths_to_offsets,
    rebatch,
    to_bytes,
)
from tillhouse.llm.documents import document_key, text_or_empty, working_space
from tillhouse.llm.recurrent import Network, NetworkShape, initialize_weights
from tillhouse.operators.joins import lookup_join
from tillhouse.session import create_local_dataframe, overridden
from tillhouse.sources.scratch import materialize

_SMOOTHING = 0.5
_SUFFIX_LENGTH = 2
# The end-of-text token is the empty string, which cannot collide with a real word.
_END_TOKEN = ""
# Minimum mass for symbols that no word maps to, as happens in a small corpus.
_UNUSED_MASS = 1e-9
_COUNTING_BYTES = 2**23
# A task merges and flushes its buffered word counts whenever they reach this many bytes.
_HELD_COUNT_BYTES = 2**25
_SCORING_SYMBOLS = 2**22
_MIN_UPDATES = 100
_HELD_OUT_PHASE = -1
# Replicas are averaged in slices of this many weights, so that no task holds all weights of all replicas.
_WEIGHTS_PER_SLICE = 2**12
_SLICES_SCHEMA = "slice bigint, tokens bigint, weights binary"
_METRICS_SCHEMA = (
    "n_tokens bigint, n_known bigint, base_score double, rare array<string>"
)
_SYMBOLS, _GAIN = "text binary", "gain double"
_SAVED_NETWORK_SCHEMA = "shape array<int>, common_words int, weights array<float>"
_HASH_JOIN_THRESHOLD_CONF = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
_PARTITION_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

# Pairs of (count, number of training words with that count), sorted by count in descending order.
_Histogram = list[tuple[int, int]]


@dataclass(frozen=True)
class LanguageModelSettings:
    """Training configuration for the language model.

    Every training text is seen once, in one of `phases` phases that double in size. Within a phase, two or
    more replicas train on about `replica_tokens` tokens each, and their weights are then averaged.
    Backpropagation is truncated to `window` tokens. The counts of the `common_words` most frequent words are
    sent to every task and all others are joined; this split does not affect the scores.

    The network starts from `shape` and grows, without limit, until the words with a dedicated symbol account for
    the fraction `coverage` of all word occurrences in the training texts. At 1, every training word has one.
    """

    shape: NetworkShape = NetworkShape()
    phases: int = 3
    replica_tokens: int = 1_000_000
    lanes: int = 256
    window: int = 16
    learning_rate: float = 0.02
    common_words: int = 2**17
    seed: int = DEFAULT_SEED
    coverage: float = 0.75


@dataclass(frozen=True)
class Lexicon:
    """The size-bounded part of the vocabulary: common words, their counts and symbols, and each symbol's mass."""

    shape: NetworkShape
    common: pa.Array
    counts: np.ndarray
    named: pa.Array
    endings: pa.Array
    masses: np.ndarray
    end_count: int
    train_tokens: int
    total_mass: float

    @property
    def symbol_type(self) -> np.dtype:
        """The smallest dtype that can store every symbol."""
        return np.min_scalar_type(self.shape.end).newbyteorder("<")

    def symbols(
        self, words: WordBatch, codes: np.ndarray, dictionary: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return symbols for dictionary-encoded words, with an end symbol after each text, and the text offsets."""
        suffix_indices = pc.index_in(
            pc.utf8_slice_codeunits(dictionary, -_SUFFIX_LENGTH), self.endings
        )
        suffix_symbols = (
            self.shape.words + suffix_indices.fill_null(len(self.endings)).to_numpy()
        )
        word_symbols = pc.index_in(dictionary, self.named).fill_null(-1).to_numpy()
        symbols = np.where(word_symbols >= 0, word_symbols, suffix_symbols).astype(
            self.symbol_type
        )[codes]
        return np.insert(
            symbols, words.offsets[1:], self.shape.end
        ), lengths_to_offsets(words.counts + 1)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the stored `counts` of all words, the `lexicon` built from them, and the network's `weights`."""

    counts: DataFrame
    lexicon: Lexicon
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        held_out: Column | bool = False,
        settings: LanguageModelSettings = LanguageModelSettings(),
    ) -> Self:
        """Train on all documents that are not `held_out`. A null `held_out` is treated as true."""
        texts = _prepare_texts(docs, held_out)
        with working_space(docs.sparkSession) as persist:
            counts = persist(_count_words(texts))
            lexicon = _build_lexicon_for_coverage(counts, settings)
            encoded = _materialize_by_phase(
                _encode_texts(texts.filter("NOT held_out"), lexicon).drop("rare"),
                settings,
            )
            return cls(counts, lexicon, _train(encoded, lexicon, settings))

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        network = (
            list(self.lexicon.shape),
            len(self.lexicon.common),
            self.weights.tolist(),
        )
        self.counts.write.parquet(f"{path}/counts")
        create_local_dataframe(
            self.counts.sparkSession, [network], _SAVED_NETWORK_SCHEMA
        ).write.parquet(f"{path}/network")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`."""
        shape, common_words, weights = spark.read.parquet(f"{path}/network").first()
        counts = spark.read.parquet(f"{path}/counts")
        lexicon = _build_lexicon(
            counts, _collect_count_histogram(counts), NetworkShape(*shape), common_words
        )
        return cls(counts, lexicon, np.array(weights, np.float32))

    def scores(self, docs: DataFrame, held_out: Column | bool = True) -> DataFrame:
        """Score any corpus, returning the same columns as `score_documents`. `held_out` only flags the rows."""
        encode = partial(_encode_batches, self.lexicon)
        score = partial(_score_batches, self.lexicon, self.weights)
        texts = _prepare_texts(docs, held_out)
        scored = texts.mapInArrow(
            lambda batches: score(encode(batches)),
            _replace_text_field(texts, _METRICS_SCHEMA, _GAIN),
        )
        with working_space(docs.sparkSession) as persist, _prefer_shuffled_hash_join(
            docs.sparkSession
        ):
            scored = materialize(scored)
            return persist(_build_score_report(scored, scored, self))


def score_documents(
    docs: DataFrame,
    held_out: Column,
    settings: LanguageModelSettings = LanguageModelSettings(),
) -> DataFrame:
    """Train on all documents that are not `held_out`, and score every row. A null `held_out` is treated as true.

    Tokens are the words with A-Z lowercased, plus an end token, so a null or empty text has one token. Besides
    `doc_id`, `held_out` and `n_tokens`, the result has `n_known` (the tokens seen in training), `train_tokens`,
    and two log10 probabilities of the whole text: `base_score` from unigram counts with add-0.5 smoothing, and
    `score` from the network. Without any training text the network keeps its initial weights.
    """
    texts = _prepare_texts(docs, held_out)
    with working_space(docs.sparkSession) as persist, _prefer_shuffled_hash_join(
        docs.sparkSession
    ):
        counts = materialize(_count_words(texts))
        lexicon = _build_lexicon_for_coverage(counts, settings)
        # Encode the texts once and reuse them for both training and scoring.
        encoded = _materialize_by_phase(_encode_texts(texts, lexicon), settings)
        model = LanguageModel(counts, lexicon, _train(encoded, lexicon, settings))
        symbols = encoded.drop("rare", "turn", "phase")
        scored = symbols.mapInArrow(
            partial(_score_batches, lexicon, model.weights),
            _replace_text_field(symbols, _GAIN),
        )
        return persist(_build_score_report(materialize(scored), encoded, model))


def _prefer_shuffled_hash_join(spark: SparkSession) -> AbstractContextManager[None]:
    """Let AQE skip sorting with a shuffled hash join when all partitions of one side fit the advisory size."""
    return overridden(
        spark, _HASH_JOIN_THRESHOLD_CONF, spark.conf.get(_PARTITION_SIZE_CONF)
    )


def _prepare_texts(docs: DataFrame, held_out: Column | bool) -> DataFrame:
    is_held_out = coalesce(lit(held_out), lit(True)).alias("held_out")
    return docs.select("doc_id", document_key(), is_held_out, text_or_empty())


def _replace_text_field(texts: DataFrame, *columns: str) -> StructType:
    """Return the schema of `texts` with the `text` field dropped and the DDL `columns` appended."""
    return StructType(
        [*texts.drop("text").schema, *StructType.fromDDL(", ".join(columns))]
    )


def _count_words(texts: DataFrame) -> DataFrame:
    counts = texts.select("held_out", "text").mapInArrow(
        _count_word_batches, "word string, count bigint, uses bigint"
    )
    # Counts are already pre-aggregated per task, so repartition first to avoid a redundant map-side aggregation.
    return (
        counts.repartition("word")
        .groupBy("word")
        .agg(F.sum("count").alias("count"), F.sum("uses").alias("uses"))
    )


def _build_lexicon_for_coverage(
    counts: DataFrame, settings: LanguageModelSettings
) -> Lexicon:
    histogram = _collect_count_histogram(counts)
    shape = settings.shape.holding(
        _vocab_size_for_coverage(histogram, settings.coverage)
    )
    return _build_lexicon(counts, histogram, shape, settings.common_words)


def _collect_count_histogram(counts: DataFrame) -> _Histogram:
    train_counts = counts.filter((col("count") > 0) & (col("word") != _END_TOKEN))
    return sorted(
        train_counts.groupBy("count").agg(F.count("*").alias("words")).collect(),
        reverse=True,
    )


def _count_at_rank(histogram: _Histogram, rank: int) -> int:
    """Return the minimum count among the `rank` most frequent training words, or 0 if there are fewer words."""
    for count, num_words in histogram:
        rank -= num_words
        if rank <= 0:
            return count
    return 0


def _vocab_size_for_coverage(histogram: _Histogram, coverage: float) -> int:
    """Return how many of the most frequent words cover the fraction `coverage` of training word occurrences."""
    remaining = math.ceil(
        coverage * sum(count * num_words for count, num_words in histogram)
    )
    vocab_size = 0
    for count, num_words in histogram:
        if count * num_words >= remaining:
            return vocab_size + math.ceil(remaining / count)
        remaining = remaining - count * num_words
        vocab_size = vocab_size + num_words
    return vocab_size


def _build_lexicon(
    counts: DataFrame, histogram: _Histogram, shape: NetworkShape, common_words: int
) -> Lexicon:
    train_counts = counts.filter("count > 0")
    is_end = col("word") == _END_TOKEN
    by_count = (desc("count"), "word")
    totals = train_counts.agg(
        F.sum("count"), F.count("*"), F.sum(when(is_end, col("count")))
    ).first()
    num_tokens, vocab_size, end_count = (total or 0 for total in totals)
    remaining = train_counts.filter(~is_end)
    # Prefilter so that only top-k candidates are sorted. This is safe because `uses` is always at least `count`.
    common = counts.filter(col("uses") >= _count_at_rank(histogram, common_words))
    common = common.orderBy(desc("uses"), "word").limit(common_words).toArrow()
    top_words = remaining.filter(col("count") >= _count_at_rank(histogram, shape.words))
    top_words = top_words.orderBy(*by_count).limit(shape.words).toArrow()
    if len(top_words):
        count, word = (top_words[name][-1].as_py() for name in ("count", "word"))
        remaining = remaining.filter(
            (col("count") < count) | ((col("count") == count) & (col("word") > word))
        )
    by_suffix = remaining.groupBy(right("word", lit(_SUFFIX_LENGTH)).alias("word"))
    suffixes = by_suffix.agg(F.sum(col("count") + _SMOOTHING).alias("count"))
    suffixes = suffixes.orderBy(*by_count).limit(shape.single_classes - 2).toArrow()

    # Each suffix class, and the fallback class that follows them, reserves mass for one out-of-vocabulary word.
    masses = np.zeros(shape.end + 1)
    fallback_symbol = shape.words + len(suffixes)
    masses[: len(top_words)] = top_words["count"].to_numpy() + _SMOOTHING
    masses[shape.words : fallback_symbol] = suffixes["count"].to_numpy()
    masses[shape.end] = end_count + _SMOOTHING
    masses[fallback_symbol] = max(
        num_tokens + _SMOOTHING * vocab_size - masses.sum(), 0
    )
    masses[shape.words : fallback_symbol + 1] += _SMOOTHING
    return Lexicon(
        shape,
        common=common["word"].combine_chunks(),
        counts=common["count"].to_numpy(),
        named=top_words["word"].combine_chunks(),
        endings=suffixes["word"].combine_chunks(),
        masses=np.maximum(masses, _UNUSED_MASS),
        end_count=end_count,
        train_tokens=num_tokens,
        total_mass=num_tokens + _SMOOTHING * (vocab_size + 1),
    )


def _encode_texts(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    return texts.mapInArrow(
        partial(_encode_batches, lexicon),
        _replace_text_field(texts, _METRICS_SCHEMA, _SYMBOLS),
    )


def _materialize_by_phase(
    encoded: DataFrame, settings: LanguageModelSettings
) -> DataFrame:
    """Materialize the encoded texts, partitioned by training phase.

    A document's hash determines its phase, replica and training order, so none depends on the input partitioning.
    """
    hashed = encoded.withColumn("turn", xxhash64(lit(settings.seed), "document"))
    phase = (
        length(F.bin(hash_to_bucket(2**settings.phases - 1, settings.seed, "turn") + 1))
        - 1
    )
    phase = when(col("held_out"), _HELD_OUT_PHASE).otherwise(phase)
    return materialize(hashed.withColumn("phase", phase), partition_by="phase")


def _train(
    encoded: DataFrame, lexicon: Lexicon, settings: LanguageModelSettings
) -> np.ndarray:
    weights = initialize_weights(lexicon.shape, lexicon.masses, settings.seed)
    num_buckets = 2**settings.phases - 1
    for phase in range(settings.phases):
        num_replicas = max(
            2,
            math.ceil(
                lexicon.train_tokens * 2**phase / num_buckets / settings.replica_tokens
            ),
        )
        sharded = encoded.filter(col("phase") == phase).withColumn(
            "replica", pmod("turn", num_replicas).cast("int")
        )
        sharded = sharded.select("replica", "turn", "text").repartitionById(
            num_replicas, "replica"
        )
        train = partial(
            _train_replica, settings, lexicon.shape, lexicon.symbol_type, weights
        )
        slices = sharded.groupBy("replica").applyInArrow(
            lambda rows: train(rows), _SLICES_SCHEMA
        )
        means = (
            slices.groupBy("slice")
            .applyInArrow(lambda rows: _average_weight_slice(rows), _SLICES_SCHEMA)
            .toArrow()
        )
        if len(means):
            weights = _deserialize_weights(means.sort_by("slice"))
    return weights


def _build_score_report(
    scored: DataFrame, encoded: DataFrame, model: LanguageModel
) -> DataFrame:
    """Build the final report by adding the scores of the rare words listed in `encoded` to the `scored` rows."""
    totals = _sum_rare_word_scores(encoded, model.counts)
    base = col("base_score") + coalesce("rare_score", lit(0.0))
    return (
        scored.select("*", "document.*")
        .join(totals, ["place", "variant"], "left")
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            (col("n_known") + coalesce("rare_known", lit(0))).alias("n_known"),
            lit(model.lexicon.train_tokens).cast("bigint").alias("train_tokens"),
            base.alias("base_score"),
            (base + col("gain")).alias("score"),
        )
    )


def _sum_rare_word_scores(encoded: DataFrame, counts: DataFrame) -> DataFrame:
    """Sum each document's score corrections for its rare words, which were initially scored as unknown.

    In a new corpus, some of these words can be hot keys that skew the join.
    """
    # Flat columns are smaller to shuffle and faster to group by than the original struct.
    rare = encoded.select("document.*", explode("rare").alias("word"))
    known = lookup_join(rare, counts.filter("count > 0"), "word", "inner")
    totals = known.groupBy("place", "variant").agg(
        F.count("*").alias("known"),
        F.sum(log10(col("count") / _SMOOTHING + 1)).alias("score"),
    )
    row_counts = encoded.groupBy("document.place", "document.variant").agg(
        F.count("*").alias("copies")
    )
    return totals.join(row_counts, ["place", "variant"]).selectExpr(
        "place",
        "variant",
        "known DIV copies AS rare_known",
        "score / copies AS rare_score",
    )


def _count_word_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts: `count` over the training texts and `uses` over all texts."""
    buffer = []
    for batch in rebatch(batches, _COUNTING_BYTES):
        words = WordBatch.lowered(batch["text"])
        is_training = ~batch["held_out"].to_numpy(zero_copy_only=False)
        codes, dictionary = words.coded()
        counts = np.bincount(
            codes[np.repeat(is_training, words.counts)], minlength=len(dictionary)
        )
        buffer.append(
            pa.record_batch(
                {"word": dictionary, "count": counts, "uses": np.bincount(codes)}
            )
        )
        buffer.append(
            pa.record_batch(
                {"word": [_END_TOKEN], "count": [int(is_training.sum())], "uses": [0]}
            )
        )
        if sum(part.nbytes for part in buffer) >= _HELD_COUNT_BYTES:
            yield from _merge_word_counts(buffer)
            buffer = []
    if buffer:
        yield from _merge_word_counts(buffer)


def _merge_word_counts(counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    by_word = pa.Table.from_batches(counts).group_by("word", use_threads=False)
    sums = by_word.aggregate([("count", "sum"), ("uses", "sum")])
    return pa.table(
        {"word": sums["word"], "count": sums["count_sum"], "uses": sums["uses_sum"]}
    ).to_batches()


def _encode_batches(
    lexicon: Lexicon, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each text as packed symbols, with unigram metrics from its common words and a list of its rare words."""
    end_score = math.log10((lexicon.end_count + _SMOOTHING) / lexicon.total_mass)
    common = lexicon.common.cast(pa.string())
    counts = np.append(lexicon.counts, 0)
    log_probs = np.log10((counts + _SMOOTHING) / lexicon.total_mass)
    for batch in rebatch(batches, _COUNTING_BYTES):
        words = WordBatch.lowered(batch["text"])
        word_strings = words.spelled()
        word_ids = pc.index_in(word_strings, common).fill_null(len(common)).to_numpy()
        rare_indices = np.flatnonzero(word_ids == len(common))
        unknown_indices = np.flatnonzero((counts == 0)[word_ids])
        rare = word_strings.take(rare_indices)
        codes = word_ids.copy()
        codes[rare_indices] += np.arange(len(rare), dtype=codes.dtype)
        symbols, offsets = lexicon.symbols(
            words, codes, pa.concat_arrays([common, rare])
        )
        columns = {
            "n_tokens": words.counts + 1,
            "n_known": words.counts
            - np.diff(unknown_indices.searchsorted(words.offsets))
            + (lexicon.end_count > 0),
            "base_score": np.bincount(words.owners(), log_probs[word_ids], len(batch))
            + end_score,
            "rare": pa.ListArray.from_arrays(
                rare_indices.searchsorted(words.offsets).astype(np.int32), rare
            ),
            "text": from_bytes(
                symbols.view(np.uint8), offsets * symbols.itemsize, pa.binary()
            ),
        }
        yield pa.record_batch(
            {name: batch[name] for name in ("doc_id", "document", "held_out")} | columns
        )


def _unpack_symbols(
    texts: pa.Array, symbol_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated symbols of the encoded texts, and the text offsets."""
    data, offsets = to_bytes(texts)
    return data.view(symbol_type).astype(np.uint32), offsets // symbol_type.itemsize


def _train_replica(
    settings: LanguageModelSettings,
    shape: NetworkShape,
    symbol_type: np.dtype,
    weights: np.ndarray,
    rows: pa.Table,
) -> pa.Table:
    symbols, _ = _unpack_symbols(
        rows.sort_by("turn")["text"].combine_chunks(), symbol_type
    )
    batch_size = int(
        np.clip(len(symbols) // (settings.window * _MIN_UPDATES), 1, settings.lanes)
    )
    network = Network(shape, weights)
    network.train(symbols, batch_size, settings.window, settings.learning_rate)
    bounds = np.append(np.arange(0, len(weights), _WEIGHTS_PER_SLICE), len(weights))
    slices = from_bytes(
        network.weights.flat.view(np.uint8), bounds * weights.itemsize, pa.binary()
    )
    return pa.table(
        {
            "slice": np.arange(len(slices)),
            "tokens": [len(symbols)] * len(slices),
            "weights": slices,
        }
    )


def _deserialize_weights(slices: pa.Table) -> np.ndarray:
    return to_bytes(slices["weights"].combine_chunks())[0].view(np.float32)


def _average_weight_slice(rows: pa.Table) -> pa.Table:
    token_counts = rows["tokens"].to_numpy()
    weights = _deserialize_weights(rows).reshape(len(rows), -1)
    mean = np.average(weights, axis=0, weights=token_counts).astype(np.float32)
    return pa.table(
        {
            "slice": rows["slice"][:1],
            "tokens": [token_counts.sum()],
            "weights": [mean.tobytes()],
        }
    )


def _score_batches(
    lexicon: Lexicon, weights: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each text's `gain`: the log10 likelihood ratio of its symbols under the network vs. the unigram model.

    A word's probability is its symbol's probability times its fraction of that symbol's mass, so a text's score
    is its base score plus this gain.
    """
    network = Network(lexicon.shape, weights)
    surprisal = -np.log10(lexicon.masses / lexicon.total_mass)
    for batch in rebatch(batches, _SCORING_SYMBOLS * lexicon.symbol_type.itemsize):
        symbols, offsets = _unpack_symbols(batch["text"], lexicon.symbol_type)
        gain = network.log_likelihoods(symbols, offsets) / math.log(10)
        gain += np.add.reduceat(surprisal[symbols], offsets[:-1])
        yield batch.drop_columns("text").append_column("gain", pa.array(gain))
