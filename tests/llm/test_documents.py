"""Tests for filtering a corpus to selected documents without shuffling it."""

import pytest
from pyspark.sql.functions import expr

from tests.compare import assert_rows_equal
from tests.llm.texts import CONFLICTING_COLUMNS, EDGE_CASE_ROWS
from tillhouse.llm.documents import (
    filter_selected_documents,
    document_key,
    summarize_selection,
)
from tillhouse.operators import joins
from tillhouse.sources.scratch import materialize


@pytest.mark.parametrize("address_bits", [22, 2])
def test_keeps_each_selected_document_once_regardless_of_filter_saturation(
    documents, monkeypatch, address_bits
):
    monkeypatch.setattr(joins, "_SIEVE_ADDRESS_BITS", address_bits)
    rows = EDGE_CASE_ROWS + [
        (doc_id, f"text {doc_id}") for doc_id in [*range(100, 400), *range(100, 130)]
    ]
    docs = documents(rows)
    selection_df = materialize(
        summarize_selection(
            docs.select("doc_id", document_key()), expr("coalesce(doc_id, 1) % 3 != 0")
        )
    )
    assert_rows_equal(
        filter_selected_documents(docs, selection_df),
        [(*row, *CONFLICTING_COLUMNS) for row in set(rows) if (row[0] or 1) % 3],
    )
