"""A Bloom filter of recent contacts that lets most items skip the contact history lookup.

It is a blocked Bloom filter (Putze, Sanders and Singler, 2007) stored as a table: each (campaign, account)
pair sets a few bits in one 64-bit word. It is built with an aggregation and probed with a join, so it never
has to fit on one machine, and it stores no account hashes. It has no false negatives, and its false positive
rate is about 1 in 200.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import approx_count_distinct, bit_or, col, lit, xxhash64

from billherald.operators.narrowing import bloom_bits, bloom_word
from billherald.operators.skew import lookup
from billherald.operators.suppression import SUPPRESSION_KEY

BLOOM_FILTER_SCHEMA = "word bigint, bits bigint, word_count bigint"

PAIRS_PER_WORD = 4


def build_contact_bloom_filter(contacts: DataFrame) -> DataFrame:
    """Build the Bloom filter, sized by the approximate number of distinct (campaign, account) pairs."""
    pair_count = contacts.agg(
        approx_count_distinct(xxhash64(*SUPPRESSION_KEY))
    ).first()[0]
    word_count = pair_count // PAIRS_PER_WORD + 1
    by_word = contacts.groupBy(bloom_word(SUPPRESSION_KEY, word_count).alias("word"))
    bloom_filter = by_word.agg(bit_or(bloom_bits(SUPPRESSION_KEY)).alias("bits"))
    return bloom_filter.withColumn("word_count", lit(word_count).cast("bigint"))


def read_bloom_filter(spark: SparkSession, path: str) -> DataFrame:
    """Read a Bloom filter from Parquet."""
    return spark.read.schema(BLOOM_FILTER_SCHEMA).parquet(path)


def flag_maybe_suppressed(items: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Add ``maybe_suppressed``. False guarantees that the (campaign, account) pair is not in the filter."""
    first_row = bloom_filter.first()
    items_with_word = items.withColumn(
        "word", bloom_word(SUPPRESSION_KEY, first_row.word_count if first_row else 1)
    )
    mask = bloom_bits(SUPPRESSION_KEY)
    return (
        lookup(items_with_word, bloom_filter.select("word", "bits"), ["word"])
        .withColumn("maybe_suppressed", col("bits").bitwiseAND(mask).eqNullSafe(mask))
        .drop("word", "bits")
    )
