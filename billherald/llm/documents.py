"""Helpers for reading, identifying, sampling and filtering documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

# Join key for per-document results. The text hash disambiguates rows with null or duplicate ids.
DOCUMENT_KEY = ("doc_id", "text_hash")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace nulls with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the full, sanitized ``text``."""
    return documents.select(col("doc_id").cast("long"), sanitize_text().alias("text"))


def select_keyed_texts(documents: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select the ``DOCUMENT_KEY`` columns, ``extra_columns`` and the full, sanitized ``text``."""
    return documents.select(
        *get_key_columns(documents), *extra_columns, sanitize_text().alias("text")
    )


def get_key_columns(documents: DataFrame) -> list[Column]:
    """Return the column expressions that make up ``DOCUMENT_KEY``."""
    return [
        documents["doc_id"].cast("long").alias("doc_id"),
        xxhash64(documents["text"]).alias("text_hash"),
    ]


def exclude_documents(
    documents: DataFrame, exclusions: DataFrame, *extra_keys: str
) -> DataFrame:
    """Anti-join ``documents`` against ``exclusions`` on ``DOCUMENT_KEY`` and ``extra_keys``, preserving all columns."""
    excluded_keys = (
        exclusions.select(*DOCUMENT_KEY, *extra_keys)
        .distinct()
        .select(struct(*DOCUMENT_KEY, *extra_keys).alias("key"))
    )
    join_key = struct(
        *get_key_columns(documents), *(documents[name] for name in extra_keys)
    )
    return documents.join(excluded_keys, join_key == excluded_keys["key"], "left_anti")


def sample_ids(ids: DataFrame, limit: int) -> DataFrame:
    """Deterministically sample up to ``limit`` rows by hash of ``doc_id``, which must be unique in ``ids``."""
    return ids.orderBy(xxhash64("doc_id"), "doc_id").limit(limit)


def get_sampled_texts(documents: DataFrame, sampled_ids: DataFrame) -> DataFrame:
    """Add ``text`` to a sample of ids small enough to broadcast, taking the minimum text if an id has several."""
    matched = select_texts(documents).join(broadcast(sampled_ids), "doc_id")
    return matched.groupBy(*sampled_ids.columns).agg(F.min("text").alias("text"))
