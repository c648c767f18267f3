"""From raw documents to training tokens: drop toxic texts, near copies, repeated passages and benchmark leaks.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory containing the corpus tables. All stages
except the last preserve the columns of `docs`. When run as a script, the pipeline checkpoints each stage's output,
so an interrupted run resumes after the last completed stage.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, when

from tillhouse.llm import bpe, decontamination, simhash, substrings
from tillhouse.llm.documents import working_space
from tillhouse.llm.queries import TRAINING_TOKENIZER, fit_toxicity, read_table
from tillhouse.llm.stages import run_resumably
from tillhouse.llm.vocabularies import get_tokenizer_path
from tillhouse.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the corpus and drop the documents it flags."""
    return fit_toxicity(spark, sf_dir).drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each SimHash group. Null and empty texts form a single group."""
    return simhash.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all but the first occurrence of each repeated passage and update `n_chars` if present.

    Documents that lose all their words are dropped. Documents that had no words to begin with, including those
    with null text, pass through unchanged.
    """
    removed_count_col = "_" + max(docs.columns, key=len)
    cleaned_df = substrings.remove_repeats(docs, count_as=removed_count_col)
    was_modified = col(f"`{removed_count_col}`") > 0
    if "n_chars" in docs.columns:
        cleaned_df = cleaned_df.withColumn(
            "n_chars", when(was_modified, length("text")).otherwise(col("n_chars"))
        )
    return cleaned_df.filter(~was_modified | (col("text") != "")).drop(
        removed_count_col
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap any benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `token_ids` and a checksum of the decoded text. Null text yields no tokens."""
    tokens_df = bpe.round_trip(docs, get_tokenizer_path(TRAINING_TOKENIZER))
    return tokens_df.withColumn("decoded_sha256", sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding_and_decoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the documents in `sf_dir`. Each stage reads the previous stage's Parquet output."""
    *filter_stages, (_, final_stage) = STAGES
    return final_stage(spark, _materialize_stages(spark, sf_dir, filter_stages), sf_dir)


def _materialize_stages(spark: SparkSession, sf_dir: str, stages: list) -> DataFrame:
    """Run and materialize `stages` in order. Each stage's scratch input is deleted once its output is written."""
    if not stages:
        return read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, stage) = stages
    with working_space(spark) as materialize:
        return materialize(
            stage(spark, _materialize_stages(spark, sf_dir, upstream_stages), sf_dir)
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run `STAGES`, write their results to the output directory and print a per-stage summary."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--data", required=True, help="folder of the corpus tables")
    parser.add_argument(
        "--output",
        required=True,
        help="folder for the stages' tables; name it again to resume",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    run_resumably(
        STAGES, read_table(spark, args.data, "documents"), args.data, args.output
    ).show(truncate=False)


if __name__ == "__main__":
    main()
