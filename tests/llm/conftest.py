"""Document fixtures for the corpus operator tests."""

import pytest
from pyspark.sql.functions import lit

from tests.llm.texts import CONFLICTING_COLUMNS, DOCS_SCHEMA


@pytest.fixture
def documents(frame, settings):
    """Return a factory for document DataFrames with extra columns that expose name collisions.

    Automatic broadcast joins are disabled for the test.
    """
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    return (
        lambda rows: frame(DOCS_SCHEMA, rows)
        .coalesce(3)
        .withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})
    )
