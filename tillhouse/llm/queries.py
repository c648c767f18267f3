"""Reports that run each corpus operator with its production settings on the tables in a directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from tillhouse.llm import (
    bpe,
    decontamination,
    language_model,
    licenses,
    sharding,
    simhash,
    substrings,
    top_k,
)
from tillhouse.llm.documents import WORD_PATTERN, matches, text_or_empty
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.toxicity import DEFAULT_THRESHOLD, ToxicityModel, fit_classifier
from tillhouse.llm.vocabularies import get_tokenizer_path
from tillhouse.sources.landing import input_path
from tillhouse.sources.scratch import create_scratch_folder

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, toxic bigint",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<double>",
}
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TRAINING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 1024
SHARDS = 8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the corpus `TABLES` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(input_path(data_dir, name))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document is in `fold`. Folds are assigned deterministically by the CRC-32 of `doc_id`."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def toxicity_test_fold() -> Column:
    """Return a predicate for the documents whose labels are held out from toxicity classifier training."""
    return in_fold(2, 4)


def fit_toxicity(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier. Labels outside the test fold supply the positive examples and the class prior."""
    labels = read_table(spark, data_dir, "labels").filter(~toxicity_test_fold())
    prior = labels.agg(avg((col("toxic") == 1).cast("int"))).first()[0] or 0.0
    return fit_classifier(
        read_table(spark, data_dir, "documents"), labels.filter("toxic = 1"), prior
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over the context length. The cache starts empty."""
    docs = read_table(spark, data_dir, "documents")
    cache_dir = create_scratch_folder(spark, "token-counts")
    counts = count_tokens(docs, get_tokenizer_path(COUNTING_TOKENIZER), cache_dir)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and the first document in its connected component.

    Two documents are connected if their fingerprints are within a Hamming distance of 2.
    """
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out from training."""
    scores = fit_toxicity(spark, data_dir).scores(
        read_table(spark, data_dir, "documents")
    )
    predicted = (col("score") >= DEFAULT_THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        toxicity_test_fold().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with checksums of its token ids and of the decoded text."""
    tokens = bpe.round_trip(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path(TRAINING_TOKENIZER),
        packed=True,
    )
    digests = sha2("token_ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return tokens.select("doc_id", "n_tokens", *digests)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under unigram and recurrent models trained on 80% of the corpus."""
    return language_model.score_documents(
        read_table(spark, data_dir, "documents"), held_out=in_fold(1, 5)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share a word 13-gram with a benchmark item, allowing up to two mismatches."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.detect_contamination(docs, benchmark)


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's location, size and checksum after a uniform shuffle into 8 shards of equal row count."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return sharding.shuffle_into_shards(docs, SHARDS).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("bigint") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses that each document names or quotes."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 20+ words and return each document's removed word count and a checksum of the rest."""
    deduplicated = substrings.remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.withColumn(
        "kept", matches(text_or_empty(), WORD_PATTERN)
    ).select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(array_join("kept", " "), 256).alias("kept_sha256"),
    )


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 other vectors by inner product for every 50th vector, with embeddings quantized to 1/256."""
    vectors = top_k.quantize_embeddings(
        read_table(spark, data_dir, "embeddings"), scale=256
    )
    return top_k.top_inner_products(vectors, is_query=col("vec_id") % 50 == 0, k=5)
