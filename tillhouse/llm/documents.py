"""Shared helpers for corpus operators: document keys, word splitting, row selection and job setup."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    regexp_extract_all,
    struct,
    xxhash64,
)

from tillhouse.operators.joins import (
    bloom_filter_matches,
    bloom_filter_misses,
    semi_join_batch,
)
from tillhouse.session import overridden
from tillhouse.sources.scratch import scratch_scope

WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"
# Sort key for documents with a null id, so that they sort last.
MAX_SORT_KEY = 2**63 - 1

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit("")).alias("text")


def document_key() -> Column:
    """Build the `document` key: a non-null struct that sorts by id and distinguishes texts with the same id."""
    sort_key = coalesce(col("doc_id").cast("bigint"), lit(MAX_SORT_KEY))
    # Match the type read back from Parquet. Otherwise a join would cast the key and trigger another shuffle.
    return (
        struct(sort_key, xxhash64(text_or_empty()))
        .cast("struct<place:bigint,variant:bigint>")
        .alias("document")
    )


def matches(text: Column, pattern: str) -> Column:
    """Return an array of all matches of a regular expression."""
    return regexp_extract_all(text, lit(pattern), 0)


def packed(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Nest each row in a `row` struct so that its column names cannot collide with `extra_cols`."""
    return docs.select(struct("*").alias("row"), *extra_cols)


def summarize_selection(selection_df: DataFrame, is_selected: Column) -> DataFrame:
    """Return the row count (`copies`) and `is_chosen` flag per `document`, given one input row per corpus row."""
    return selection_df.groupBy("document").agg(
        count("*").alias("copies"), bool_or(is_selected).alias("is_chosen")
    )


def filter_selected_documents(docs: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Return one row per selected document, given the materialized `summarize_selection` output for all documents.

    Two Bloom filters resolve most rows during the scan: rows that are definitely selected and unique are kept, and
    rows that are definitely not selected are dropped. Only the remainder is shuffled for an exact join, and it
    grows as the filters saturate.
    """
    rows = packed(docs, document_key())
    duplicate_or_rejected = summary_df.filter("copies > 1 OR NOT is_chosen")
    selected_keys = bloom_filter_matches(
        summary_df.filter("is_chosen"), duplicate_or_rejected, "document"
    )
    verified_df = semi_join_batch(
        bloom_filter_matches(rows, duplicate_or_rejected, "document"),
        selected_keys,
        "document",
    ).dropDuplicates(["document"])
    return (
        bloom_filter_misses(rows, duplicate_or_rejected, "document")
        .unionByName(verified_df)
        .select("row.*")
    )


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 4 MB, unless the session already sets a size.

    Spark's default suits narrow rows. With documents, it uses hundreds of megabytes of off-heap memory per task.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(2**22))


@contextmanager
def working_space(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a `scratch_scope` that also deletes each step's shuffle files as soon as its result is written.

    A multi-step job then needs only enough disk space for its largest step, rather than for all steps combined.
    """
    configure_arrow_batch_size(spark)
    with overridden(
        spark, _SHUFFLE_CLEANUP_CONF, "true"
    ), scratch_scope() as persist_result:
        yield persist_result
