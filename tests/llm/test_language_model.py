"""Tests for the recurrent language model's gradients, probabilities and document scores."""

import math
import tracemalloc
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.texts import EDGE_CASE_ROWS, lowered, generate_text, split_words
from tillhouse.llm import language_model, recurrent
from tillhouse.llm.batches import WordBatch, lengths_to_offsets
from tillhouse.llm.language_model import (
    LanguageModel,
    LanguageModelSettings,
    score_documents,
)
from tillhouse.llm.optimizer import Adam
from tillhouse.llm.recurrent import Network, NetworkShape, Weights

TINY_SHAPE = NetworkShape(
    word_classes=2, class_words=3, single_classes=3, embedding=3, hidden=4
)
SETTINGS = LanguageModelSettings(
    shape=NetworkShape(2, 4, 6, 8, 12), phases=2, common_words=20
)
HELD_OUT_CONDITION = "doc_id % 5 = 1"


@pytest.fixture
def network():
    return Network(
        TINY_SHAPE,
        np.random.default_rng(0).normal(0, 0.7, len(Weights(TINY_SHAPE).flat)),
    )


def compute_log_likelihoods(network, sequences):
    return network.log_likelihoods(
        np.concatenate(sequences),
        lengths_to_offsets(np.array([len(sequence) for sequence in sequences])),
    )


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(1)
    weights = network.weights.flat
    window = (
        *rng.integers(0, TINY_SHAPE.end + 1, (2, 6, 5)),
        rng.normal(size=(TINY_SHAPE.hidden, 5)),
    )

    def compute_loss(delta):
        return Network(TINY_SHAPE, weights + delta).gradient(*window)[0]

    numerical_gradient = [
        (compute_loss(delta) - compute_loss(-delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(weights))
    ]
    assert network.gradient(*window)[1] == pytest.approx(numerical_gradient, abs=1e-5)


def test_batched_windowed_scoring_matches_single_pass_per_sequence(network):
    rng = np.random.default_rng(2)
    sequences = [
        np.append(rng.integers(0, TINY_SHAPE.end, length), TINY_SHAPE.end)
        for length in [0, 5000, *[3, 40, 17] * 100]
    ]
    initial_state = np.zeros((TINY_SHAPE.hidden, 1))
    expected = [
        -network.gradient(
            np.roll(sequence, 1)[:, None], sequence[:, None], initial_state
        )[0]
        for sequence in sequences
    ]
    assert compute_log_likelihoods(network, sequences) == pytest.approx(expected)


def test_scores_are_independent_of_pool_size(network, monkeypatch):
    rng = np.random.default_rng(2)
    sequences = [
        np.append(rng.integers(0, TINY_SHAPE.end, length), TINY_SHAPE.end)
        for length in [0, 90, 7] * 200
    ]
    expected = compute_log_likelihoods(network, sequences)
    monkeypatch.setattr(recurrent, "_POOLED_CELLS", 5000)
    assert compute_log_likelihoods(network, sequences) == pytest.approx(
        expected, rel=1e-12
    )


def test_next_symbol_probabilities_sum_to_one(network):
    state = np.full((TINY_SHAPE.hidden, 1), 0.3)
    losses = [
        network.gradient(np.array([[2]]), np.array([[symbol]]), state)[0]
        for symbol in range(TINY_SHAPE.end + 1)
    ]
    assert np.exp(-np.array(losses)).sum() == pytest.approx(1)


@pytest.mark.parametrize("tile_scores", [1, 70, 200])
@pytest.mark.parametrize(
    "symbols",
    [range(TINY_SHAPE.end + 1), [0, 1], [4, TINY_SHAPE.end], [TINY_SHAPE.end]],
)
def test_loss_and_gradient_are_independent_of_tile_size(
    network, monkeypatch, tile_scores, symbols
):
    rng = np.random.default_rng(3)
    window = (*rng.choice(symbols, (2, 21, 5)), rng.normal(size=(TINY_SHAPE.hidden, 5)))
    baseline = network.gradient(*window)
    monkeypatch.setattr(recurrent, "_TILE_SCORES", tile_scores)
    for actual, expected in zip(network.gradient(*window), baseline, strict=True):
        assert actual == pytest.approx(expected, rel=1e-12)


@pytest.mark.parametrize("shift", [-1000, 1000])
def test_loss_and_gradient_are_stable_for_extreme_logits(network, shift):
    rng = np.random.default_rng(3)
    window = (
        *rng.integers(0, TINY_SHAPE.end + 1, (2, 6, 5)),
        rng.normal(size=(TINY_SHAPE.hidden, 5)),
    )
    baseline = network.gradient(*window)
    network.weights.classes[:, -1] += shift
    network.weights.words[0, :, -1] += shift
    for actual, expected in zip(network.gradient(*window), baseline, strict=True):
        assert actual == pytest.approx(expected)


def test_scoring_does_not_materialize_logits_for_full_window():
    shape = TINY_SHAPE.holding(90_000)
    rng = np.random.default_rng(4)
    large_network = Network(shape, Weights(shape).flat)
    sequences = [
        np.append(rng.integers(0, shape.words, 15), shape.end) for _ in range(256)
    ]
    assert (
        measure_peak_memory(lambda: compute_log_likelihoods(large_network, sequences))
        < 256 * 16 * shape.word_classes * 4
    )


def test_optimizer_matches_reference_adam_without_copying_all_weights():
    gradients = np.random.default_rng(5).normal(size=(3, 1_000_003)).astype(np.float32)
    weights, expected, first_moment, second_moment = np.zeros(
        (4, gradients.shape[1]), np.float32
    )
    optimizer = Adam(weights)
    assert (
        measure_peak_memory(
            lambda: [optimizer.step(gradient, 0.02) for gradient in gradients]
        )
        < weights.nbytes / 4
    )
    for step, gradient in enumerate(gradients, start=1):
        first_moment += (1 - 0.9) * (gradient - first_moment)
        second_moment += (1 - 0.99) * (gradient * gradient - second_moment)
        expected -= (
            0.02
            / (1 - 0.9**step)
            * first_moment
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
    assert (weights == expected).all()


@pytest.mark.parametrize("lanes", [1, 7])
def test_training_exactly_matches_adam_on_full_gradient(monkeypatch, lanes):
    monkeypatch.setattr(recurrent, "_TILE_SCORES", 200)
    monkeypatch.setattr(recurrent, "_GROUP_WEIGHTS", 250)
    monkeypatch.setattr("tillhouse.llm.optimizer._BLOCK_PARAMETERS", 100)
    shape = TINY_SHAPE.holding(200)
    rng = np.random.default_rng(6)
    expected = rng.normal(0, 0.5, len(Weights(shape).flat)).astype(np.float32)
    symbols = rng.integers(0, shape.end + 1, lanes * 50)
    trained_network = Network(shape, expected)
    symbols[::9] = shape.end
    trained_network.train(symbols, lanes, 8, 0.02)

    inputs, targets = (
        sequence.reshape(lanes, 50).T for sequence in (np.roll(symbols, 1), symbols)
    )
    state = np.zeros((shape.hidden, lanes), np.float32)
    optimizer = Adam(expected)
    for start in range(0, 50, 8):
        window = inputs[start : start + 8], targets[start : start + 8], state
        _, gradient, state = Network(shape, expected).gradient(*window)
        optimizer.step(gradient, 0.02 * (1 - start / 50))
    assert (trained_network.weights.flat == expected).all()


def test_training_does_not_materialize_full_gradient():
    shape = NetworkShape().holding(90_000)
    large_network = Network(shape, Weights(shape).flat)
    symbols = np.random.default_rng(7).integers(0, shape.words, 200)
    assert (
        measure_peak_memory(lambda: large_network.train(symbols, 4, 16, 0.02))
        < 3 * large_network.weights.flat.nbytes
    )


@pytest.mark.parametrize(("held_bytes", "rows_per_word"), [(2**20, 1), (1, 6)])
def test_task_preaggregates_word_counts_within_memory_limit(
    monkeypatch, held_bytes, rows_per_word
):
    monkeypatch.setattr(language_model, "_COUNTING_BYTES", 8)
    monkeypatch.setattr(language_model, "_HELD_COUNT_BYTES", held_bytes)
    batch = pa.record_batch(
        {"held_out": [False, True] * 6, "text": ["a B a", "b c"] * 6}
    )
    counts = (
        pa.Table.from_batches(language_model._count_word_batches(iter([batch])))
        .to_pandas()
        .groupby("word")
    )
    assert set(counts.size()) == {rows_per_word}
    assert list(counts.sum().itertuples()) == [
        ("", 6, 0),
        ("a", 12, 12),
        ("b", 6, 12),
        ("c", 0, 6),
    ]


def test_common_words_are_ranked_by_frequency_including_held_out_texts(documents):
    docs = documents([(0, "d d d c c b b a"), (1, "z z z z a")])
    model = LanguageModel.fit(
        docs, expr(HELD_OUT_CONDITION), replace(SETTINGS, common_words=3, phases=1)
    )
    assert model.lexicon.common.to_pylist() == ["z", "d", "a"]


def test_scans_input_once_to_count_and_once_to_train_and_score(spark, documents):
    docs = documents(
        [(doc_id, generate_text(doc_id, 40, 50)) for doc_id in range(50)]
    ).select("doc_id", "text")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    assert (
        score_documents(
            docs.mapInArrow(count_rows, docs.schema), expr(HELD_OUT_CONDITION), SETTINGS
        ).count()
        == 50
    )
    assert rows_read.value == 2 * 50


def test_counts_and_base_scores_are_exact(documents):
    held_out_flags = [doc_id is None or doc_id % 5 == 1 for doc_id, _ in EDGE_CASE_ROWS]
    tokenized_texts = [[*split_words(lowered(text)), ""] for _, text in EDGE_CASE_ROWS]
    counts = Counter(
        token
        for tokens, is_held_out in zip(tokenized_texts, held_out_flags, strict=True)
        if not is_held_out
        for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = []
    for (doc_id, _), is_held_out, tokens in zip(
        EDGE_CASE_ROWS, held_out_flags, tokenized_texts, strict=True
    ):
        base_score = sum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        expected.append(
            (
                doc_id,
                is_held_out,
                len(tokens),
                sum(token in counts for token in tokens),
                counts.total(),
                base_score,
            )
        )
    scored_rows = collect_rows(
        score_documents(documents(EDGE_CASE_ROWS), expr(HELD_OUT_CONDITION), SETTINGS)
    )
    assert_rows_equal([row[:-1] for row in scored_rows], expected)
    assert all(-math.inf < row[-1] < 0 for row in scored_rows)


def test_learns_word_order_from_training_texts_only(documents):
    training_rows = [
        (5 * i, f"the cat sat on a {generate_text(i, 1, 50)} " * 12) for i in range(300)
    ]
    held_out_rows = [(1, "the cat sat on a w7 " * 12), (6, "a on w7 sat the cat " * 12)]
    scores_df = score_documents(
        documents(training_rows + held_out_rows), expr(HELD_OUT_CONDITION), SETTINGS
    )
    ordered, permuted = scores_df.where("held_out").orderBy("doc_id").collect()
    assert ordered.base_score == pytest.approx(permuted.base_score)
    assert permuted.score < ordered.base_score < 2 * ordered.score

    repartitioned_df = documents(training_rows[::-1]).repartition(5)
    rescored_df = score_documents(
        repartitioned_df, expr(HELD_OUT_CONDITION), replace(SETTINGS, common_words=1000)
    )
    assert_rows_equal(
        rescored_df, collect_rows(scores_df.where("NOT held_out")), tolerance=1e-4
    )


def test_network_scales_with_vocabulary_and_distinguishes_words_with_same_suffix(
    documents,
):
    words = [f"w{i:04}ing" for i in range(2000)]
    model = LanguageModel.fit(
        documents(
            [(doc_id, " ".join(words[doc_id % 20 :: 20])) for doc_id in range(60)]
        )
    )
    assert model.lexicon.named.to_pylist()[:1500] == words[:1500]
    assert (
        model.lexicon.masses[model.lexicon.shape.words]
        == 3.5 * (len(words) - len(model.lexicon.named)) + 0.5
    )
    first_row, second_row = model.scores(
        documents([(1, "w0980ing w1000ing"), (2, "w0980ing w1401ing")])
    ).collect()
    assert first_row.score - first_row.base_score != pytest.approx(
        second_row.score - second_row.base_score
    )


def test_full_coverage_assigns_unique_symbols_in_large_vocabulary(documents):
    text = " ".join(f"w{i}" for i in range(70_000))
    model = LanguageModel.fit(
        documents([(1, text)]),
        settings=LanguageModelSettings(TINY_SHAPE, phases=1, coverage=1.0),
    )
    words = WordBatch.lowered(pa.array([text]))
    symbols, _ = model.lexicon.symbols(words, *words.coded())
    assert len(set(symbols)) == 70_001


def test_saved_model_scores_on_new_corpus_match_held_out_scores(
    spark, documents, tmp_path
):
    training_rows = [(5 * i, generate_text(i, 40, 50)) for i in range(100)] + [
        (1000, "seldom")
    ]
    new_rows = [
        (1, "seldom " * 500),
        (6, f"{generate_text(7, 30, 50)} unheard"),
        (11, None),
    ]
    LanguageModel.fit(documents(training_rows), settings=SETTINGS).save(
        str(tmp_path / "model")
    )
    expected_df = score_documents(
        documents(training_rows + new_rows), expr(HELD_OUT_CONDITION), SETTINGS
    ).where("held_out")
    actual_df = LanguageModel.load(spark, str(tmp_path / "model")).scores(
        documents(new_rows)
    )
    assert_rows_equal(actual_df, collect_rows(expected_df), tolerance=1e-4)


def test_handles_empty_training_set(documents):
    assert score_documents(documents([]), lit(False), SETTINGS).isEmpty()
    (row,) = score_documents(
        documents([(1, "never seen")]), lit(True), SETTINGS
    ).collect()
    assert row[:-1] == (1, True, 3, 0, 0, 0.0)
    assert -math.inf < row.score < 0
