"""Tests for the toxicity classifier, based on held-out accuracy. The insults are made-up words."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.texts import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, generate_text
from tillhouse.llm.optimizer import sigmoid
from tillhouse.llm.toxicity import (
    FeatureDensities,
    ToxicityModel,
    ToxicitySettings,
    fit_classifier,
    minimize_risk,
)

INSULTS = ["Grobnik!", "snarfle,", "“zörgling”", "BLAGGOT"]


def make_text(doc_id):
    """Generate a document's text, appending insults when doc_id is a multiple of five."""
    insults = random.Random(doc_id).choices(INSULTS, k=3) if doc_id % 5 == 0 else []
    return " ".join([generate_text(doc_id, 80, vocabulary=300), *insults])


def test_detects_toxic_texts_in_unlabelled_and_held_out_data(documents, frame):
    rows = [(doc_id, make_text(doc_id)) for doc_id in range(100, 900)] + EDGE_CASE_ROWS
    positives_df = frame(
        "doc_id bigint",
        [(doc_id,) for doc_id in [*range(100, 400, 5), 100, None, 10**9]],
    )
    model = fit_classifier(
        documents(rows),
        positives_df,
        0.2,
        ToxicitySettings(max_positives=50, max_unlabelled=600),
    )
    clean_rows = [
        row for row in rows if not any(insult in (row[1] or "") for insult in INSULTS)
    ]
    assert_rows_equal(
        model.drop_toxic(documents(rows)),
        [(*row, *CONFLICTING_COLUMNS) for row in clean_rows],
    )
    scores = collect_rows(model.scores(documents(EDGE_CASE_ROWS)))
    assert [doc_id for doc_id, score in scores if 0 <= score < 0.3] == [
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    ]
    held_out_scores = model.probabilities(
        pa.array([make_text(doc_id) for doc_id in range(1000, 1200)])
    )
    assert ((held_out_scores >= 0.3) == (np.arange(200) % 5 == 0)).all()
    assert (
        model.probabilities(
            pa.array([f"{generate_text(0, 20_000, 300)} {' '.join(INSULTS * 200)}"])
        )[0]
        >= 0.3
    )


def test_clean_class_risk_stays_non_negative_when_model_can_overfit():
    is_positive = np.arange(200) < 20
    indices = np.arange(200)
    one_hot_features = FeatureDensities(indices, indices, np.ones(200))
    weights, bias = minimize_risk(
        one_hot_features, 200, is_positive, ~is_positive, 0.3, ToxicitySettings()
    )
    losses = np.logaddexp(0, weights + bias)
    assert losses[~is_positive].mean() - 0.3 * losses[is_positive].mean() > -0.01
    assert sigmoid(bias) > 0.1


@pytest.mark.parametrize("prior", [0.2, 0.0])
def test_save_and_load_preserves_scores(spark, documents, frame, tmp_path, prior):
    docs_df = documents([(doc_id, make_text(doc_id)) for doc_id in range(100)])
    model = fit_classifier(
        docs_df,
        frame("doc_id bigint", [(doc_id,) for doc_id in range(0, 100, 5)]),
        prior,
    )
    model.save(spark, str(tmp_path / "model"))
    assert_rows_equal(
        ToxicityModel.load(spark, str(tmp_path / "model")).scores(docs_df),
        collect_rows(model.scores(docs_df)),
    )


def test_scores_are_zero_without_training_data(documents, frame):
    model = fit_classifier(documents([]), frame("doc_id bigint", []), 0.1)
    assert_rows_equal(
        model.scores(documents(EDGE_CASE_ROWS)),
        [(doc_id, 0.0) for doc_id, _ in EDGE_CASE_ROWS],
    )
    assert model.drop_toxic(documents([])).isEmpty()
