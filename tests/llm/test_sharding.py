"""Tests that shuffling into shards is exactly balanced, deterministic and uniform."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.texts import CONFLICTING_COLUMNS, EDGE_CASE_ROWS
from tillhouse.llm import sharding
from tillhouse.llm.sharding import (
    sample_communication_matrix,
    shuffle_into_shards,
    write_shards,
)


@pytest.mark.parametrize(
    ("rows", "shards"), [(EDGE_CASE_ROWS, 3), (EDGE_CASE_ROWS[:2], 8), ([], 8)]
)
def test_assigns_unique_shard_and_slot_to_each_row(documents, rows, shards):
    sharded_rows = collect_rows(
        shuffle_into_shards(documents(rows).withColumn("shard", lit("old")), shards)
    )
    assert_rows_equal(
        [row[:-2] for row in sharded_rows],
        [(*row, *CONFLICTING_COLUMNS) for row in rows],
    )
    assert_rows_equal(
        [row[-2:] for row in sharded_rows],
        [(i % shards, i // shards) for i in range(len(rows))],
    )


def test_shuffle_is_uniform_and_depends_only_on_rows_and_seed(spark, tmp_path):
    docs_df = spark.range(10_003).select(
        col("id").alias("doc_id"), lit("copy").alias("text")
    )
    write_shards(shuffle_into_shards(docs_df, 4), str(tmp_path / "shards"))
    written_rows = collect_rows(
        spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "shard", "slot")
    )
    assert_rows_equal(
        shuffle_into_shards(docs_df.repartition(7), 4).drop("text"), written_rows
    )
    assert (
        len(
            set(written_rows)
            & set(collect_rows(shuffle_into_shards(docs_df, 4, seed=7).drop("text")))
        )
        < 10
    )
    assert_rows_equal(
        [row[1:] for row in written_rows], [(i % 4, i // 4) for i in range(10_003)]
    )
    ids, shards, slots = np.array(sorted(written_rows)).T
    assert np.abs(np.corrcoef([ids, shards, slots]) - np.eye(3)).max() < 0.04
    assert (np.diff(shards) == 0).mean() == pytest.approx(1 / 4, abs=0.02)


def test_rows_with_duplicate_keys_are_shuffled_uniformly(spark):
    id_col = col("id")
    doc_id = when(id_col % 3 == 0, -1).when(id_col % 3 == 1, id_col)
    docs_df = spark.range(9000).select(
        doc_id.alias("doc_id"), (id_col % 2).cast("string").alias("text"), id_col
    )
    sharded_rows = collect_rows(shuffle_into_shards(docs_df, 4))
    assert_rows_equal([row[:3] for row in sharded_rows], collect_rows(docs_df))
    assert_rows_equal(
        [row[3:] for row in sharded_rows], [(i % 4, i // 4) for i in range(9000)]
    )
    assert_rows_equal(
        shuffle_into_shards(docs_df.repartition(5), 4).drop("id"),
        [(*row[:2], *row[3:]) for row in sharded_rows],
    )
    is_hot_key, shards, slots = np.array(
        [(row[0] == -1, *row[3:]) for row in sharded_rows]
    ).T
    assert np.abs(np.corrcoef([is_hot_key, shards, slots]) - np.eye(3)).max() < 0.04


def test_plan_has_single_hash_exchange(documents):
    sharded_df = shuffle_into_shards(
        documents([(doc_id, "text") for doc_id in range(50)]), 3
    )
    assert (
        sharded_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning")
        == 1
    )


@pytest.mark.parametrize("largest_urn", [10**9, 4])
def test_communication_matrix_is_hypergeometric(monkeypatch, largest_urn):
    monkeypatch.setattr(sharding, "_LARGEST_URN", largest_urn)
    rng = np.random.default_rng(0)
    samples = [
        sample_communication_matrix(np.array([6, 0, 9, 5]), np.array([7, 7, 6]), rng)[
            0, 1
        ]
        for _ in range(4000)
    ]
    expected_pmf = [
        math.comb(6, k) * math.comb(14, 7 - k) / math.comb(20, 7) for k in range(7)
    ]
    assert np.bincount(samples, minlength=7) / len(samples) == pytest.approx(
        expected_pmf, abs=0.025
    )


def test_matrix_marginals_are_exact_for_billions_of_rows():
    source_sizes = np.full(1000, 4 * 10**7)
    shard_sizes = np.full(8, 5 * 10**9)
    matrix = sample_communication_matrix(
        source_sizes, shard_sizes, np.random.default_rng(0)
    )
    assert (matrix.sum(axis=1) == source_sizes).all()
    assert (matrix.sum(axis=0) == shard_sizes).all()
