"""Tests for raw row validation."""

from tests.cafe import on
from tests.compare import assert_rows_equal
from tillhouse.operators import screening
from tillhouse.sources.schemas import INPUT_SCHEMAS


def test_valid_rows_are_retained_without_being_materialized(frame, monkeypatch):
    early, late = on("2024-01-01"), on("2024-02-01")
    valid_rows = [(f"i{i}", "o1", "F1", early) for i in range(500)]
    invalid_rows = [
        ("i0", "o1", "F1", late, "copy"),
        ("rival", "o1", "F1", early, "repeated_key"),
        ("rival", "lost", "F1", early, "repeated_key"),
        (None, "o1", "F1", early, "null_key"),
        ("orphan", "lost", "F1", early, "no_parent"),
        ("loose", None, "F1", early, "no_parent"),
    ]
    original_materialize = screening.materialize
    materialized_dfs = []

    def spy_materialize(df):
        materialized_dfs.append(original_materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(screening, "materialize", spy_materialize)
    items_df = frame(
        INPUT_SCHEMAS["raw_items"], valid_rows + [row[:-1] for row in invalid_rows]
    )
    validated_df = screening.validate_items(items_df, frame("id string", [("o1",)]))
    assert_rows_equal(
        validated_df,
        [
            *((*row, "kept", 1) for row in valid_rows),
            *((*row, 1) for row in invalid_rows),
        ],
    )
    assert sum(df.count() for df in materialized_dfs) < 20
