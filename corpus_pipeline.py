"""Training corpus pipeline: quality filtering, near-deduplication, decontamination, pseudonymization, tokenization.

Each stage takes a Spark session, the previous stage's output and the directory containing the other tables. All but
the last preserve their input columns, regardless of name. Every stage handles empty input and processes texts of any
length without truncation. The first stage drops null and empty texts and the second drops duplicate rows; later
stages filter neither, and a null text produces no tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, lit, size

from billherald.llm import bpe
from billherald.llm.decontamination import drop_contaminated
from billherald.llm.documents import read_table
from billherald.llm.near_duplicates import drop_near_duplicates
from billherald.llm.pseudonyms import replace_personal_data
from billherald.llm.quality import drop_low_quality
from billherald.llm.queries import (
    get_pseudonym_key,
    get_tokenizer_path,
    read_trusted_ids,
)
from billherald.session import materialize, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no words or are too dissimilar to those labeled as high quality."""
    return drop_low_quality(docs, read_trusted_ids(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID in each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a copy of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms and recompute ``n_chars`` (0 for null text)."""
    pseudonymized = replace_personal_data(docs, get_pseudonym_key(spark))
    return pseudonymized.withColumn(
        "n_chars", coalesce(length("text"), lit(0)).cast("long")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``token_ids`` and ``n_tokens``."""
    return bpe.encode(docs, get_tokenizer_path()).withColumn(
        "n_tokens", size("token_ids").cast("long")
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("pseudonyms", pseudonymize),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each to shared storage. Only the final output is retained."""
    docs = read_table(spark, sf_dir, "documents")
    with scratch_scope(spark) as materialize_final:
        for stage_number, (name, stage) in enumerate(STAGES, start=1):
            write = materialize_final if stage_number == len(STAGES) else materialize
            docs = write(stage(spark, docs, sf_dir), name)
    return docs
