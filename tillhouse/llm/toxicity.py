"""Toxicity scoring with positive-unlabelled (PU) learning, which needs no labelled non-toxic examples.

See Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator" (2017). The model is linear
in the densities (length-normalised frequencies) of selected words and word stems.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, log, xxhash64

from tillhouse.functions.hashing import DEFAULT_SEED
from tillhouse.llm.batches import WordBatch, rebatch
from tillhouse.llm.documents import (
    configure_arrow_batch_size,
    text_or_empty,
    working_space,
)
from tillhouse.llm.optimizer import Adam, sigmoid
from tillhouse.session import create_local_dataframe
from tillhouse.sources.scratch import materialize

DEFAULT_THRESHOLD = 0.3

_STEM_BYTES = (5, 6, 7)
_HASH_BITS = 22
_BATCH_BYTES = 2**22
# Smoothing term added to every word count, so a single word cannot dominate the score of a very short text.
_PRIOR_WORDS = 30
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_IS_SEPARATOR = np.array(
    [byte < 128 and not chr(byte).isalnum() for byte in range(256)]
)
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pN\pM]"


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters for the classifier.

    Training uses at most `max_positives` positive and `max_unlabelled` unlabelled documents, sampled by a hash
    of their ids, and the top `features` words and stems most over-represented in the positives.
    Only the densities of those features in those documents are collected to the driver.
    """

    max_positives: int = 10_000
    max_unlabelled: int = 30_000
    features: int = 512
    steps: int = 300
    learning_rate: float = 0.2
    shrinkage: float = 0.02
    seed: int = DEFAULT_SEED


class FeatureDensities(NamedTuple):
    """A sparse document-feature matrix in COO format. Values are occurrences per hundred words."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier: the hash buckets of the selected features, their weights, and the bias."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory as a single-row Parquet table."""
        row = self.buckets.tolist(), self.weights.tolist(), self.bias
        create_local_dataframe(
            spark, [row], "buckets array<bigint>, weights array<double>, bias double"
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`."""
        buckets, weights, bias = spark.read.parquet(path).first()
        return cls(np.array(buckets, np.int64), np.array(weights), bias)

    def scores(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and a `score` from 0 to 1 for every row. A text without words is scored on the bias alone."""
        configure_arrow_batch_size(docs.sparkSession)
        return docs.select("doc_id", self._score().alias("score"))

    def drop_toxic(
        self, docs: DataFrame, threshold: float = DEFAULT_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below `threshold`, preserving all columns. Requires no shuffle."""
        configure_arrow_batch_size(docs.sparkSession)
        return docs.filter(self._score() < threshold)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the toxicity score of each text in a batch."""
        rows, columns, values = compute_feature_densities(texts, self.buckets)
        return sigmoid(
            np.bincount(rows, values * self.weights[columns], len(texts)) + self.bias
        )

    def _score(self) -> Column:
        def score(texts: pa.Array) -> pa.Array:
            batches = rebatch([pa.record_batch({"text": texts})], _BATCH_BYTES)
            return pa.array(
                np.concatenate([self.probabilities(batch["text"]) for batch in batches])
            )

        return arrow_udf(score, "double")(text_or_empty())


def fit_classifier(
    docs: DataFrame,
    positive_ids: DataFrame,
    prior: float,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit a classifier with the `docs` whose `doc_id` is in `positive_ids` as positives and all `docs` as unlabelled.

    `prior` is the fraction of toxic documents in `docs`. Documents with a null id are excluded from training,
    and duplicate ids count once. With no positive documents, or a prior of 0, every score is 0.
    """
    if not 0 <= prior <= 1:
        raise ValueError("prior must be between 0 and 1")
    with working_space(docs.sparkSession):
        sample = materialize(_sample_training_data(docs, positive_ids, settings))
        labels = sample.drop("text").toArrow().sort_by("doc_id")
        ids, is_positive, is_unlabelled = (
            column.to_numpy() for column in labels.columns
        )
        if not is_positive.any() or prior == 0:
            return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -np.inf)
        buckets = _select_feature_buckets(
            sample, is_positive.sum() / is_unlabelled.sum(), settings.features
        )
        densities = sample.mapInArrow(
            partial(_density_batches, buckets),
            "doc_id bigint, feature short, value float",
        )
        densities = densities.toArrow().sort_by(
            [("doc_id", "ascending"), ("feature", "ascending")]
        )
    doc_ids, columns, values = (column.to_numpy() for column in densities.columns)
    matrix = FeatureDensities(np.searchsorted(ids, doc_ids), columns, values)
    return ToxicityModel(
        buckets,
        *minimize_risk(
            matrix, len(buckets), is_positive, is_unlabelled, prior, settings
        ),
    )


def minimize_risk(
    matrix: FeatureDensities,
    num_features: int,
    is_positive: np.ndarray,
    is_unlabelled: np.ndarray,
    prior: float,
    settings: ToxicitySettings,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise the non-negative PU estimate of the logistic risk.

    The negative-class risk is estimated as the risk on unlabelled texts minus `prior` times that on positives.
    True risk cannot be negative, so a negative estimate indicates overfitting and triggers a gradient ascent
    step instead. Weights are constrained to be non-negative, so no word can offset a toxic one.
    """
    rows, columns, values = matrix
    positive_weights = prior * is_positive / is_positive.sum()
    negative_weights = is_unlabelled / is_unlabelled.sum() - positive_weights
    penalty = settings.shrinkage * prior / np.sqrt(is_positive.sum())
    parameters = np.zeros(num_features + 1)
    weights = parameters[:-1]
    optimizer = Adam(parameters)
    for step in range(settings.steps):
        logits = (
            np.bincount(rows, values * weights[columns], len(is_positive))
            + parameters[-1]
        )
        scores = sigmoid(logits)
        is_overfitted = negative_weights @ np.logaddexp(0, logits) < 0
        logit_grads = (
            -negative_weights * scores
            if is_overfitted
            else negative_weights * scores + positive_weights * (scores - 1)
        )
        gradient = np.append(
            np.bincount(columns, values * logit_grads[rows], num_features) + penalty,
            logit_grads.sum(),
        )
        optimizer.step(gradient, settings.learning_rate * (1 - step / settings.steps))
        np.maximum(weights, 0, out=weights)
    return weights, float(parameters[-1])


def compute_feature_densities(texts: pa.Array, buckets: np.ndarray) -> FeatureDensities:
    """Compute the density of each feature in `buckets` for each text."""
    word_counts, doc_indices, hashes = _extract_hashed_features(texts)
    bucket_to_column = np.full(2**_HASH_BITS, -1, np.int16)
    bucket_to_column[buckets] = np.arange(len(buckets))
    columns = bucket_to_column[hashes]
    num_features = max(len(buckets), 1)
    is_selected = columns >= 0
    flat_indices, counts = np.unique(
        doc_indices[is_selected] * num_features + columns[is_selected],
        return_counts=True,
    )
    rows, columns = np.divmod(flat_indices, num_features)
    return FeatureDensities(
        rows, columns, 100 * counts / (word_counts[rows] + _PRIOR_WORDS)
    )


def _extract_hashed_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's word count, plus the text index and hash bucket of every word or stem occurrence."""
    words = WordBatch(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
        ),
        _IS_SEPARATOR,
    )
    uint64_view = np.ndarray(
        len(words.data) + 1,
        "<u8",
        np.append(words.data, np.zeros(8, np.uint8)),
        strides=1,
    )
    sizes, doc_indices = words.ends - words.starts, words.owners()
    word_masks = _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    prefixes = uint64_view[words.starts] & word_masks
    suffixes = uint64_view[np.maximum(words.starts, words.ends - 8)] & word_masks
    features = [
        (
            doc_indices,
            (prefixes * _HASH_MULTIPLIER + sizes.astype(np.uint64)) * _HASH_MULTIPLIER
            + suffixes,
        )
    ]
    features += [
        (
            doc_indices[sizes >= stem_size],
            prefixes[sizes >= stem_size] & _LOW_BYTE_MASKS[stem_size],
        )
        for stem_size in _STEM_BYTES
    ]
    doc_indices, codes = map(np.concatenate, zip(*features, strict=True))
    return (
        words.counts,
        doc_indices,
        (codes * _HASH_MULTIPLIER >> np.uint64(64 - _HASH_BITS)).view(np.int64),
    )


def _sample_training_data(
    docs: DataFrame, positive_ids: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Return `doc_id`, `positive`, `unlabelled` and `text` for the sampled documents. The two samples may overlap."""
    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty()).dropna()
    ids = texts.select("doc_id").distinct()
    positives = ids.join(positive_ids.select("doc_id"), "doc_id", "left_semi")
    positives = positives.orderBy(xxhash64(lit(settings.seed), "doc_id")).limit(
        settings.max_positives
    )
    unlabelled = ids.orderBy(xxhash64(lit(settings.seed), "doc_id")).limit(
        settings.max_unlabelled
    )
    sampled = positives.withColumn("confirmed", lit(True)).union(
        unlabelled.withColumn("confirmed", lit(False))
    )
    labels = sampled.groupBy("doc_id").agg(
        F.max("confirmed").alias("positive"), (~F.min("confirmed")).alias("unlabelled")
    )
    return (
        texts.join(broadcast(labels), "doc_id")
        .groupBy(labels.columns)
        .agg(F.max("text").alias("text"))
    )


def _select_feature_buckets(
    sample: DataFrame, size_ratio: float, num_features: int
) -> np.ndarray:
    """Select the buckets most over-represented in positive documents, ranked by Poisson deviance."""
    frequencies = sample.mapInArrow(
        _count_bucket_frequencies, "bucket bigint, positive double, unlabelled double"
    )
    totals = frequencies.groupBy("bucket").agg(
        F.sum("positive").alias("positive"), F.sum("unlabelled").alias("unlabelled")
    )
    observed = col("positive")
    expected = (col("unlabelled") + 1) * float(size_ratio)
    deviance = observed * log(observed / expected) - observed + expected
    top_buckets = (
        totals.filter(observed > expected)
        .orderBy(deviance.desc(), "bucket")
        .limit(num_features)
    )
    return np.array([row.bucket for row in top_buckets.collect()], np.int64)


def _count_bucket_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count each bucket's document frequency per label within one partition."""
    counts = {label: np.zeros(2**_HASH_BITS) for label in ("positive", "unlabelled")}
    for batch in rebatch(batches, _BATCH_BYTES // 2):
        _, doc_indices, hashes = _extract_hashed_features(batch["text"])
        flat_indices = np.sort(hashes * len(batch) + doc_indices)
        buckets, rows = np.divmod(
            flat_indices[np.diff(flat_indices, prepend=-1) > 0], len(batch)
        )
        for label, totals in counts.items():
            np.add.at(
                totals, buckets[batch[label].to_numpy(zero_copy_only=False)[rows]], 1.0
            )
    nonzero_buckets = np.flatnonzero(np.logical_or(*counts.values()))
    yield pa.record_batch(
        {
            "bucket": nonzero_buckets,
            **{label: totals[nonzero_buckets] for label, totals in counts.items()},
        }
    )


def _density_batches(
    buckets: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, _BATCH_BYTES):
        rows, columns, values = compute_feature_densities(batch["text"], buckets)
        arrays = [
            batch["doc_id"].take(rows),
            columns.astype(np.int16),
            values.astype(np.float32),
        ]
        yield pa.record_batch(arrays, ["doc_id", "feature", "value"])
