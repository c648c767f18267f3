"""Tests for the corpus reports and pipeline on Parquet directories. The toxic term is a made-up word."""

import re

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows
from tests.llm.texts import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, generate_text
from tillhouse.llm import bpe, queries, queries_sql
from tillhouse.llm.vocabularies import get_tokenizer_path

SHARED = generate_text(900, 60, 300)
LEAK = generate_text(901, 30, 300)
CLEAN_DOCS = [
    (doc_id, generate_text(doc_id, 100, 300)) for doc_id in range(100, 300)
] + [(300, f"{SHARED} first")]
TOXIC_DOCS = [
    (doc_id, generate_text(doc_id, 100, 300) + " grobnik" * 3)
    for doc_id in range(400, 450)
]
INJECTED_DOCS = [
    (500, CLEAN_DOCS[0][1].upper()),
    (501, f"{generate_text(501, 90, 300)} {SHARED}"),
    (502, f"quoting {LEAK}"),
]


@pytest.fixture
def folder(frame, tmp_path):
    def write_tables(rows):
        tables = {
            "documents": [
                (doc_id, text, "en", "made up", len(text or ""))
                for doc_id, text in rows
            ],
            "labels": [
                (doc_id, int("grobnik" in (text or ""))) for doc_id, text in rows[::2]
            ],
            "benchmark": [(1, LEAK)],
        }
        for name, table_rows in tables.items():
            frame(queries.TABLES[name], table_rows).coalesce(2).write.parquet(
                f"{tmp_path}/{name}.parquet"
            )
        return str(tmp_path)

    return write_tables


def test_reports_match_reference_sql(spark, sample_dir):
    repeats_df = queries.repeated_passage_report(spark, sample_dir)
    assert_matches_sql(repeats_df, queries_sql.WORDS_LEFT_AFTER_REPEATS, sample_dir)
    mentions_df = queries.license_report(spark, sample_dir).drop("labels", "score")
    assert_matches_sql(mentions_df, queries_sql.LICENSE_MENTIONS, sample_dir)
    assert_matches_sql(
        queries.best_inner_products(spark, sample_dir),
        queries_sql.BEST_INNER_PRODUCTS,
        sample_dir,
    )


def test_sharding_plan_has_no_python_udf_single_partition_or_global_sort(
    spark, sample_dir
):
    plan = (
        queries.shard_manifest(spark, sample_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search(
        "Python|Arrow|ExistingRDD|SinglePartition|rangepartitioning", plan
    )


def test_pipeline_removes_only_toxic_duplicate_and_contaminated_content(
    spark, folder, documents
):
    retained_df = documents([*CLEAN_DOCS, (501, generate_text(501, 90, 300))])
    expected = collect_rows(
        bpe.encode(retained_df, get_tokenizer_path(queries.TRAINING_TOKENIZER))
    )
    assert_rows_equal(
        corpus_pipeline.run(
            spark, folder(CLEAN_DOCS + TOXIC_DOCS + INJECTED_DOCS)
        ).drop("decoded_sha256"),
        expected,
    )


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, folder, documents):
    data_dir, docs_df = folder(EDGE_CASE_ROWS), documents(EDGE_CASE_ROWS).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    *filter_stages, (_, tokenize) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        input_dtypes, docs_df = docs_df.dtypes, spark.createDataFrame(
            stage(spark, docs_df, data_dir).toArrow()
        )
        assert docs_df.dtypes == input_dtypes
    assert all(
        row[2:] == (*CONFLICTING_COLUMNS, row[1] and len(row[1]))
        for row in collect_rows(docs_df)
    )
    expected_ids = [1, 4, 5, 6, 7, 8, 10, 10, None, -5, 2**62, 12]
    assert_rows_equal(
        tokenize(spark, docs_df, data_dir).select("doc_id"),
        [(doc_id,) for doc_id in expected_ids],
    )


def test_pipeline_handles_empty_corpus(spark, folder):
    assert corpus_pipeline.run(spark, folder([])).isEmpty()


def test_script_writes_output_table_per_stage(
    spark, folder, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    corpus_pipeline.main(
        ["--data", folder(CLEAN_DOCS), "--output", f"{tmp_path}/prepared"]
    )
    table_path = f"{tmp_path}/prepared/1_bpe_encoding_and_decoding"
    assert spark.read.parquet(table_path).count() == len(CLEAN_DOCS)
    assert table_path in capsys.readouterr().out
