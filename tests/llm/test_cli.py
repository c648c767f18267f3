"""End-to-end tests that chain the corpus CLI commands. A made-up word stands in for toxic content."""

import pytest

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.texts import DOCS_SCHEMA, generate_text
from tillhouse.llm.cli import main
from tillhouse.llm.vocabularies import get_tokenizer_path

CLEAN_DOCS = [(doc_id, generate_text(doc_id, 100, 300)) for doc_id in range(120)]


@pytest.fixture
def stored(frame, tmp_path):
    def write_table(name, schema, rows):
        frame(schema, rows).coalesce(2).write.parquet(f"{tmp_path}/{name}")
        return f"{tmp_path}/{name}"

    return write_table


@pytest.fixture
def run(tmp_path):
    def run_command(name, input_path, *options):
        main([name, input_path, f"{tmp_path}/{name}", *map(str, options)])
        return f"{tmp_path}/{name}"

    return run_command


def test_filter_and_shard_commands(spark, stored, run):
    toxic_rows = [
        (doc_id, generate_text(doc_id, 100, 300) + " grobnik" * 3)
        for doc_id in range(200, 230)
    ]
    overlapping_rows = [
        (300, CLEAN_DOCS[0][1]),
        (301, generate_text(301, 30)),
        (302, f"{generate_text(302, 90)} {generate_text(1, 30, 300)}"),
    ]
    docs_path = stored("docs", DOCS_SCHEMA, CLEAN_DOCS + toxic_rows + overlapping_rows)
    model_path = run(
        "fit-toxicity",
        docs_path,
        "--confirmed",
        stored("confirmed", DOCS_SCHEMA, toxic_rows[:20]),
        "--prior",
        0.2,
    )
    docs_path = run(
        "remove-repeats",
        run(
            "drop-near-duplicates", run("drop-toxic", docs_path, "--model", model_path)
        ),
    )
    benchmark_path = stored(
        "benchmark", "item_id bigint, text string", [overlapping_rows[1]]
    )
    shards_df = spark.read.parquet(
        run(
            "shard",
            run("drop-contaminated", docs_path, "--benchmark", benchmark_path),
            "--shards",
            2,
        )
    )
    assert_rows_equal(
        shards_df.select("doc_id", "text"), [*CLEAN_DOCS, (302, generate_text(302, 90))]
    )
    assert_rows_equal(shards_df.groupBy("shard").count(), [(0, 61), (1, 60)])


def test_tokenization_and_report_commands(spark, stored, run):
    rows = [*CLEAN_DOCS[:3], (3, "Released under the MIT License")]
    docs_path = stored("docs", DOCS_SCHEMA, rows)
    tokenizer_args = ("--tokenizer", get_tokenizer_path("byte_bpe_50k.json"))
    decoded_df = spark.read.parquet(
        run("decode", run("encode", docs_path, *tokenizer_args), *tokenizer_args)
    )
    assert_rows_equal(decoded_df.select("doc_id", "decoded"), rows)
    counts_df = spark.read.parquet(
        run("count-tokens", docs_path, *tokenizer_args, "--cache", f"{docs_path}-cache")
    )
    assert_rows_equal(
        counts_df.select("doc_id", "n_tokens"),
        collect_rows(decoded_df.select("doc_id", "n_tokens")),
    )
    assert_rows_equal(
        spark.read.parquet(run("scan-licenses", docs_path)).select("labels"),
        [("",)] * 3 + [("mit",)],
    )
    scores_df = spark.read.parquet(
        run("score", docs_path, "--model", run("fit-language-model", docs_path))
    )
    assert_rows_equal(
        scores_df.filter("score < 0").select("n_known"), [(101,)] * 3 + [(6,)]
    )


def test_search_command(spark, stored, run):
    vectors_path = stored(
        "vectors",
        "vec_id bigint, embedding array<double>",
        [(1, [1.0]), (2, [2.0]), (3, [-3.0])],
    )
    results_path = run(
        "search", vectors_path, "--queries", "vec_id = 1", "--count", 1, "--scale", 2
    )
    assert_rows_equal(spark.read.parquet(results_path), [(1, 1, 2, 8)])
