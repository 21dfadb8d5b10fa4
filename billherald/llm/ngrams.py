"""Shared utilities for n-gram language models: encoding words, counting n-grams and joining texts with the counts.

A text is tokenized into its words followed by an end token. Start tokens pad the left context, so every token ends one
n-gram of each order. Words and n-grams are identified by 64-bit hashes and are never pruned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    log2,
    monotonically_increasing_id,
    spark_partition_id,
)

from billherald.llm.batches import (
    Record,
    as_list_array,
    get_column_ddl,
    map_batches,
    map_records,
)
from billherald.llm.shards import (
    SHARD_CHUNK_SCHEMA,
    ShardedTable,
    join_blocks,
    pack,
    scatter,
    sum_by_key,
    unpack,
)
from billherald.llm.spelling import SpellingModel
from billherald.session import materialize

START, END, UNSEEN, _FIRST_WORD = range(4)
MAX_SHORT_CODES = 1 << 20
# Number of 64-bit cells (16 MB in total) in the Bloom filter of words without a short code.
_FILTER_CELLS = 1 << 21
TOKENS_PER_SHARD = 2_000_000
# Texts are joined with a model in this many sequential waves, so only one wave's shuffle files are on disk at a time.
WAVES = 2

Splitter = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
# Per-token statistics for one order: the ``count`` of the n-gram ending at the token, and its context statistics.
Evidence = dict[str, np.ndarray]


class NgramLevel(NamedTuple):
    """The n-grams of one order with their ``count``, and statistics for their contexts (all but the last word)."""

    ngrams: ShardedTable
    contexts: ShardedTable


class Vocabulary(NamedTuple):
    """Training corpus size, including end tokens, and the word encoding used for shuffles and storage.

    Up to ``MAX_SHORT_CODES`` of the most frequent words are encoded by rank, which packs into a byte or two. Only these
    words are broadcast. All others are encoded by hash, so the limit affects data size but not results.
    ``rare_words`` is a Bloom filter of the hashed words, if any, so most unknown words encode as ``UNSEEN`` instead.

    If ``spelling`` is set, ``known_spellings`` is the total probability it assigns to the training vocabulary.
    """

    split: Splitter
    n_tokens: int
    n_distinct: int
    short_codes: Broadcast
    rare_words: Broadcast | None
    spelling: SpellingModel | None
    known_spellings: float

    @property
    def complete(self) -> bool:
        """Whether every word in the training corpus has a short code."""
        return self.rare_words is None

    def tokens(self, texts: pa.Array) -> np.ndarray:
        """Encode texts as word codes, appending an end token to each text."""
        hashes, offsets = self.split(texts)
        words = pa.array(hashes).dictionary_encode()
        distinct_hashes = words.dictionary.to_numpy()
        codes = np.full(len(distinct_hashes), UNSEEN)
        if not self.complete:
            may_be_known = (
                self.rare_words.value[(distinct_hashes >> 6) % _FILTER_CELLS]
                >> (distinct_hashes & 63)
                & 1
            )
            codes = np.where(
                may_be_known, distinct_hashes | np.iinfo(np.int64).min, codes
            )
        frequent_hashes, ranks = self.short_codes.value
        if len(frequent_hashes):
            indices = np.searchsorted(frequent_hashes, distinct_hashes) % len(
                frequent_hashes
            )
            codes = np.where(
                frequent_hashes[indices] == distinct_hashes, ranks[indices], codes
            )
        return np.insert(codes[words.indices.to_numpy()], offsets[1:], END)

    def spelled(self, texts: pa.Array, tokens: np.ndarray) -> np.ndarray:
        """Return log10 spelling probabilities for possibly unknown tokens, normalized over all unknown words."""
        positions = np.flatnonzero(_may_be_unknown(tokens[tokens != END]))
        return self.spelling.log_chances(texts, positions) - np.log10(
            1 - self.known_spellings
        )


def build_vocabulary(
    texts: DataFrame,
    split: Splitter,
    max_short_codes: int = MAX_SHORT_CODES,
    spelling: SpellingModel | None = None,
) -> Vocabulary:
    """Build a vocabulary by counting the words in the ``text`` column and ranking the most frequent ones."""

    def count_batch(batch: pa.RecordBatch) -> Mapping[str, pa.Array]:
        words = pa.array(split(batch["text"])[0]).dictionary_encode()
        word_indices = words.indices.to_numpy()
        positions = np.empty(len(words.dictionary), np.int64)
        positions[word_indices] = np.arange(len(word_indices))
        probabilities = (
            10 ** spelling.log_chances(batch["text"], positions)
            if spelling
            else np.zeros(len(positions))
        )
        # A null word represents the end token.
        return {
            "word": pa.concat_arrays([words.dictionary, pa.nulls(1, pa.int64())]),
            "count": np.append(np.bincount(word_indices), batch.num_rows),
            "chance": np.append(probabilities, 0.0),
        }

    by_word = map_batches(
        texts.select("text"), count_batch, "word long, count long, chance double"
    ).groupBy("word")
    counts = materialize(
        by_word.agg(F.sum("count").alias("count"), F.max("chance").alias("chance")),
        "word-counts",
    )
    binned_counts = counts.withColumn("magnitude", floor(4 * log2("count")))
    aggregates = (
        F.count("*").alias("words"),
        F.sum("count").alias("tokens"),
        F.sum("chance").alias("chance"),
    )
    histogram = binned_counts.groupBy("magnitude").agg(*aggregates).collect()
    n_distinct, max_rare_magnitude = 0, -1
    for magnitude, n_words, *_ in sorted(histogram, reverse=True):
        n_distinct += n_words
        if n_distinct > max_short_codes:
            max_rare_magnitude = max(max_rare_magnitude, magnitude)
    frequent_words = (
        binned_counts.filter(col("magnitude") > max_rare_magnitude)
        .dropna()
        .select("word", "count")
        .toArrow()
        .sort_by("word")
    )
    ranks = np.empty(len(frequent_words), np.int32)
    ranks[np.argsort(-frequent_words["count"].to_numpy(), kind="stable")] = (
        _FIRST_WORD + np.arange(len(frequent_words))
    )
    short_codes = texts.sparkSession.sparkContext.broadcast(
        (frequent_words["word"].to_numpy(), ranks)
    )
    n_tokens = sum(row.tokens for row in histogram)
    known_spellings = sum(row.chance for row in histogram)
    rare_words = (
        None
        if max_rare_magnitude < 0
        else _build_word_filter(
            binned_counts.filter(col("magnitude") <= max_rare_magnitude).dropna()
        )
    )
    return Vocabulary(
        split, n_tokens, n_distinct, short_codes, rare_words, spelling, known_spellings
    )


def _build_word_filter(words: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter that sets one bit per ``word``.

    The lowest six bits of the hash select the bit position, and the next bits select the cell.
    """
    by_cell = words.groupBy(
        expr(f"int(pmod(shiftright(word, 6), {_FILTER_CELLS})) AS cell")
    )
    nonzero_cells = by_cell.agg(
        expr("bit_or(shiftleft(1L, int(word & 63))) AS bits")
    ).toArrow()
    cells = np.zeros(_FILTER_CELLS, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return words.sparkSession.sparkContext.broadcast(cells)


def ngrams_ending_at(tokens: np.ndarray, order: int) -> np.ndarray:
    """Return the n-gram ending at each token, as a matrix with one row per n-gram position."""
    rows = [tokens]
    while len(rows) < order:
        previous_tokens = np.roll(rows[0], 1)
        rows.insert(
            0,
            np.where(
                (previous_tokens == END) | (rows[0] == START), START, previous_tokens
            ),
        )
    return np.array(rows)


def count_ngrams(texts: DataFrame, vocabulary: Vocabulary, order: int) -> ShardedTable:
    """Count the n-grams of one order, using enough shards for each to fit in a task's memory."""
    if order < 1:
        raise ValueError("The order of a model is at least 1")
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_shards = max(n_partitions, vocabulary.n_tokens // TOKENS_PER_SHARD + 1)

    def count_batch(batch: pa.RecordBatch) -> Mapping[str, list]:
        keys = ngrams_ending_at(vocabulary.tokens(batch["text"]), order)
        chunks = list(scatter(keys, [np.ones(keys.shape[1], np.int64)], n_shards))
        return {
            name: [chunk[name] for chunk in chunks]
            for name in ("shard", "keys", "values")
        }

    return sum_by_key(
        map_batches(texts.select("text"), count_batch, SHARD_CHUNK_SCHEMA),
        n_shards,
        ["count"],
    )


def counts_of_counts(ngrams: ShardedTable, max_count: int) -> np.ndarray:
    """Return the number of n-grams with each count from 0 to ``max_count``."""

    def compute_histograms(records: Iterator[Record]) -> Iterator[Record]:
        for record in records:
            (counts,) = unpack(record["values"])
            for count, n_ngrams in enumerate(
                np.bincount(counts[counts <= max_count]).tolist()
            ):
                yield {"count": count, "number": n_ngrams}

    partial_histograms = map_records(
        ngrams.rows.select("values"), compute_histograms, "count int, number long"
    )
    histogram = dict(partial_histograms.groupBy("count").sum("number").collect())
    return np.array([histogram.get(count, 0) for count in range(max_count + 1)], float)


def join_levels(
    blocks: DataFrame,
    levels: Sequence[NgramLevel],
    get_ngrams: Callable[[Record], np.ndarray],
    process_block: Callable[[Record, list[Evidence]], Iterable[Record]],
    schema: str,
) -> DataFrame:
    """Look up each block's n-gram statistics and pass them to ``process_block``, lowest order first."""

    def get_join_keys(block: Record) -> list[np.ndarray]:
        ngrams = get_ngrams(block)
        return [
            keys
            for order in range(1, len(ngrams) + 1)
            for keys in (ngrams[-order:], ngrams[-order:-1])
        ]

    def merge_and_process(
        block: Record, lookup_results: list[Evidence]
    ) -> Iterable[Record]:
        return process_block(
            block,
            [
                ngram | context
                for ngram, context in zip(lookup_results[::2], lookup_results[1::2])
            ],
        )

    return join_blocks(
        blocks,
        [table for level in levels for table in level],
        get_join_keys,
        merge_and_process,
        schema,
    )


def sum_over_tokens(
    texts: DataFrame,
    vocabulary: Vocabulary,
    levels: Sequence[NgramLevel],
    compute_metrics: Callable[[list[Evidence]], Mapping[str, np.ndarray]],
    metrics_schema: str,
    adjust_stats: (
        Callable[[list[Evidence], np.ndarray, list[Record]], list[Evidence]] | None
    ) = None,
) -> DataFrame:
    """Replace ``text`` with ``n_tokens`` and the sums of the per-token values from ``compute_metrics``.

    If the vocabulary has a spelling model, the unigram statistics include ``spelled``, the log10 spelling probabilities
    of unknown words. ``adjust_stats`` can modify the statistics first; it also receives the tokens of a block of
    consecutive texts and each text's other columns.
    """
    passthrough_columns = [name for name in texts.columns if name != "text"]
    order = len(levels)
    passthrough_schema = ", ".join(get_column_ddl(texts, passthrough_columns))

    def to_block(batch: pa.RecordBatch) -> Mapping[str, pa.Array | list]:
        rows = as_list_array(
            batch.select(passthrough_columns).to_struct_array(),
            np.array([0, batch.num_rows]),
        )
        tokens = vocabulary.tokens(batch["text"])
        spelling_log_probs = (
            vocabulary.spelling and vocabulary.spelled(batch["text"], tokens).tobytes()
        )
        return {
            "rows": rows,
            "tokens": [pack(tokens[None])],
            "spelled": [spelling_log_probs],
        }

    def get_ngrams(block: Record) -> np.ndarray:
        return ngrams_ending_at(unpack(block["tokens"])[0], order)

    def aggregate_block(block: Record, stats: list[Evidence]) -> Iterator[Record]:
        (tokens,) = unpack(block["tokens"])
        if vocabulary.spelling:
            stats[0]["spelled"] = np.zeros(len(tokens))
            stats[0]["spelled"][_may_be_unknown(tokens)] = np.frombuffer(
                block["spelled"]
            )
        if adjust_stats:
            stats = adjust_stats(stats, tokens, block["rows"])
        ends = np.flatnonzero(tokens == END) + 1
        starts = np.append(0, ends[:-1])
        sums = {
            name: np.add.reduceat(values, starts)
            for name, values in compute_metrics(stats).items()
        }
        sums["n_tokens"] = ends - starts
        for i, row in enumerate(block["rows"]):
            yield row | {name: values[i].item() for name, values in sums.items()}

    blocks = map_batches(
        texts,
        to_block,
        f"rows array<struct<{passthrough_schema}>>, tokens binary, spelled binary",
    )
    wave = (spark_partition_id() + col("block")) % WAVES
    blocks_with_ids = blocks.withColumn(
        "block", monotonically_increasing_id()
    ).withColumn("wave", wave)
    # Materialize the blocks so their ids and contents stay stable across task retries.
    materialized_blocks = materialize(
        blocks_with_ids, "token-blocks", partition_by="wave"
    )
    schema = f"{passthrough_schema}, n_tokens long, {metrics_schema}"
    wave_results = []
    for wave_id in range(WAVES):
        wave_blocks = materialized_blocks.filter(col("wave") == wave_id).drop("wave")
        if not wave_results or not wave_blocks.isEmpty():
            wave_results.append(
                materialize(
                    join_levels(
                        wave_blocks, levels, get_ngrams, aggregate_block, schema
                    ),
                    "token-sums",
                )
            )
    return reduce(DataFrame.union, wave_results)


def _may_be_unknown(tokens: np.ndarray) -> np.ndarray:
    return (tokens < 0) | (tokens == UNSEEN)
