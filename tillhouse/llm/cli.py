"""The corpus operators on the command line. Each reads a Parquet table and writes a new folder."""

import argparse
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse.llm import (
    bpe,
    decontamination,
    licenses,
    sharding,
    simhash,
    substrings,
    token_counts,
    top_k,
)
from tillhouse.llm.documents import working_space
from tillhouse.llm.language_model import LanguageModel
from tillhouse.llm.toxicity import DEFAULT_THRESHOLD, ToxicityModel, fit_classifier
from tillhouse.session import build_session

# A command returns the table to write, or None if it has written its output itself.
Command = Callable[[DataFrame, argparse.Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    with working_space(spark):
        result = args.command(spark.read.parquet(args.input), args)
        if result is not None:
            result.write.parquet(args.output)


def count_tokens(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Count each document's tokens, tokenizing only the texts that the cache has not seen."""
    return token_counts.count_tokens(docs, args.tokenizer, args.cache)


def drop_near_duplicates(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Keep the first document of each group of close SimHash fingerprints."""
    return simhash.drop_near_duplicates(docs, args.shingle_words, args.max_distance)


def fit_toxicity(docs: DataFrame, args: argparse.Namespace) -> None:
    """Learn a toxicity classifier from confirmed toxic documents and the unlabelled rest."""
    spark = docs.sparkSession
    fit_classifier(docs, spark.read.parquet(args.confirmed), args.prior).save(
        spark, args.output
    )


def drop_toxic(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Keep the documents that a saved toxicity classifier does not reject."""
    return ToxicityModel.load(docs.sparkSession, args.model).drop_toxic(
        docs, args.threshold
    )


def encode(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Turn texts into token ids."""
    return bpe.encode(docs, args.tokenizer)


def decode(encoded: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Turn the token ids that encode wrote back into texts."""
    return bpe.decode(encoded, args.tokenizer)


def fit_language_model(docs: DataFrame, args: argparse.Namespace) -> None:
    """Train the recurrent language model on all documents."""
    LanguageModel.fit(docs).save(args.output)


def score(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Give each document its log probability under a saved language model."""
    return (
        LanguageModel.load(docs.sparkSession, args.model).scores(docs).drop("held_out")
    )


def drop_contaminated(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Keep the documents that overlap no benchmark item."""
    return decontamination.drop_contaminated(
        docs, docs.sparkSession.read.parquet(args.benchmark)
    )


def shard(docs: DataFrame, args: argparse.Namespace) -> None:
    """Shuffle the documents uniformly into shards of equal row counts."""
    sharding.write_shards(sharding.shuffle_into_shards(docs, args.shards), args.output)


def scan_licenses(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Label each document with the licenses that it names or quotes."""
    return licenses.scan_licenses(docs, containment=args.containment)


def remove_repeats(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Cut out the passages that also occur earlier in the corpus."""
    anchor_words = min(args.min_words, substrings.RepeatRule.anchor_words)
    return substrings.remove_repeats(
        docs, substrings.RepeatRule(args.min_words, anchor_words)
    )


def search(embeddings: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Find the other vectors with the highest inner products for each query, exactly."""
    return top_k.top_inner_products(
        top_k.quantize_embeddings(embeddings, args.scale),
        expr(args.queries),
        args.count,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse.llm", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command, tokenizes: bool = False) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        sub.set_defaults(command=command)
        sub.add_argument("input", help="the Parquet table to read")
        sub.add_argument("output", help="a new folder")
        if tokenizes:
            sub.add_argument(
                "--tokenizer", type=Path, required=True, help="a tokenizer file"
            )
        return sub

    add(count_tokens, tokenizes=True).add_argument(
        "--cache", required=True, help="folder of the stored counts"
    )

    sub = add(drop_near_duplicates)
    sub.add_argument("--shingle-words", type=int, default=3)
    sub.add_argument("--max-distance", type=int, default=2, help="in bits")

    sub = add(fit_toxicity)
    sub.add_argument(
        "--confirmed",
        required=True,
        help="Parquet table of the doc_id of toxic documents",
    )
    sub.add_argument(
        "--prior",
        type=float,
        required=True,
        help="the share of all documents that are toxic",
    )

    sub = add(drop_toxic)
    sub.add_argument("--model", required=True, help="folder that fit-toxicity wrote")
    sub.add_argument("--threshold", type=float, default=DEFAULT_THRESHOLD)

    add(encode, tokenizes=True)
    add(decode, tokenizes=True)
    add(fit_language_model)
    add(score).add_argument(
        "--model", required=True, help="folder that fit-language-model wrote"
    )
    add(drop_contaminated).add_argument(
        "--benchmark", required=True, help="Parquet table of item_id and text"
    )
    add(shard).add_argument("--shards", type=int, required=True)
    add(scan_licenses).add_argument(
        "--containment", type=float, default=licenses.DEFAULT_CONTAINMENT
    )
    add(remove_repeats).add_argument(
        "--min-words", type=int, default=substrings.RepeatRule.min_words
    )

    sub = add(search)
    sub.add_argument(
        "--queries",
        required=True,
        help="a SQL condition on vec_id that picks the queries",
    )
    sub.add_argument("--count", type=int, default=5)
    sub.add_argument(
        "--scale",
        type=int,
        default=256,
        help="components are compared in steps of one over this",
    )
    return parser
