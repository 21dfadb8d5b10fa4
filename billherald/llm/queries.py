"""Queries that run each corpus operator on its full input table. Each takes a SparkSession and a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    crc32,
    lit,
    size,
)

from billherald.llm import bpe
from billherald.llm.decontamination import flag_contaminated
from billherald.llm.documents import read_table
from billherald.llm.hash_tree import HashTree
from billherald.llm.katz import score_katz, train_katz
from billherald.llm.lexical_search import search
from billherald.llm.licenses import scan_licenses
from billherald.llm.near_duplicates import group_near_duplicates
from billherald.llm.pseudonyms import pseudonymize
from billherald.llm.quality import classify_quality
from billherald.llm.sharding import assign_shards, get_shard
from billherald.llm.toxicity import score_toxicity, train_toxicity
from billherald.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from billherald.session import scratch_scope

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.billherald.pseudonyms.secret"
# Insecure placeholder key, used when the setting above is missing.
EXAMPLE_PSEUDONYM_KEY = "example-pseudonym-key"

TOKENIZER_FILE = "word_bpe_49k.json"
TOXICITY_THRESHOLD = 0.7
NUM_SHARDS = 40

# Allow and block rules for classifying page URLs.
SITE_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
# Notice phrases whose occurrences are counted in the license report.
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the pseudonymization key from the session config, falling back to the example key."""
    return spark.conf.get(PSEUDONYM_KEY_SETTING, EXAMPLE_PSEUDONYM_KEY).encode()


def get_tokenizer_path() -> str:
    """Return the tokenizer file path in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the IDs of documents labeled as high quality."""
    return read_table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text, with the count and spans of its replacements."""
    pseudonymized = pseudonymize(
        read_table(spark, data_dir, "documents"), get_pseudonym_key(spark)
    )
    return pseudonymized.select(
        "doc_id", "text", size("spans").cast("long").alias("n_replaced"), "spans"
    )


def katz_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a Katz model trained on a 90% split; the rest are ``held_out``."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(10) == 0
    with scratch_scope(spark) as persist_result:
        model = train_katz(documents.filter(~held_out))
        train_tokens = lit(model.vocabulary.n_tokens).cast("long").alias("train_tokens")
        scores = score_katz(documents, model).select(
            "doc_id",
            held_out.alias("held_out"),
            "n_tokens",
            "n_known",
            train_tokens,
            "base_score",
            "score",
        )
        return persist_result(scores, "katz-scores")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by matching site rules against its host as written, falling back to keywords in the host."""
    return classify_urls(
        read_table(spark, data_dir, "pages"), SITE_RULES, bare_hosts=False
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, restriction score and base phrase positions."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    base_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*BASE_PHRASES)
    )
    return scanned.withColumn("base", base_notices).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        array_join(array_sort(array_distinct("base.label")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on two thirds of the labels; the rest are ``held_out``."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(3) == 1
    model = train_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scores = score_toxicity(documents, model)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "worst_word"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and flag the one to keep in each group."""
    groups = group_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4
    )
    return groups.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    return bpe.encode_and_decode(
        read_table(spark, data_dir, "documents"), get_tokenizer_path()
    ).selectExpr(
        "doc_id",
        "length(packed_ids) div 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, reporting the matched item and its position."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def quality_classifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and keep flag, using documents labeled as high quality as the trusted set."""
    return classify_quality(
        read_table(spark, data_dir, "documents"), read_trusted_ids(spark, data_dir)
    ).drop("text_hash")


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's key-based shard and slot, and the shard it would get if one more shard were added."""
    manifest = assign_shards(
        read_table(spark, data_dir, "documents"), HashTree.of_equal_shards(NUM_SHARDS)
    )
    grown_shard = get_shard("doc_id", HashTree.of_equal_shards(NUM_SHARDS + 1)).alias(
        "grown_shard"
    )
    return manifest.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("key").alias("law"),
        "shard",
        "slot",
        grown_shard,
    )


def benchmark_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top lexical search results for each benchmark item."""
    return search(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds
