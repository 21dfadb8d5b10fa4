"""Detect exact, partial and edited copies of benchmark items in training documents.

Rare n-grams from the items serve as *seeds*. Passages around seed hits are joined to the items on the seed, and each
candidate pair is scored by Smith-Waterman alignment. Only those passages are shuffled, and neither table is broadcast.

An n-gram is rare if its probability under the corpus's unigram frequencies is low. Its observed count is not used,
since that would hide the most frequently leaked items. Both contiguous n-grams and skip-grams (every other word) are
hashed, and the two kinds match each other, so a copy is detected even if none of its words remain adjacent.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    col,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log2,
    map_from_arrays,
    max_by,
    min_by,
    monotonically_increasing_id,
    percent_rank,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from billherald.llm.alignment import MATCH, align
from billherald.llm.batches import (
    as_list_array,
    as_numpy,
    map_batches,
    map_column,
    offsets_to_segment_ids,
)
from billherald.llm.documents import (
    DOCUMENT_KEY,
    get_key_columns,
    select_keyed_texts,
    sanitize_text,
    exclude_documents,
)
from billherald.llm.words import split_words, count_remaining_words
from billherald.operators.skew import lookup
from billherald.session import materialize, scratch_scope

# An alignment is a copy if it reaches this fraction of the item's maximum score, or the score of this many exact words.
MIN_SIMILARITY = 0.5
MIN_COPIED_WORDS = 13

# The (n-gram size, stride) of each kind of seed.
SEED_SHAPES = ((2, 1), (3, 1), (4, 1), (2, 2), (3, 2))
# A word sequence is rare if its probability at any given position is at most this value.
MAX_SEED_PROBABILITY = 1e-8
# N-grams shared by more items than this are template text, which must not displace item-specific seeds.
TEMPLATE_ITEM_THRESHOLD = 10

# Smoothing term added to the total word count. Without it, a tiny corpus would have no rare words.
_PRIOR_WORDS = 10_000
_BLOOM_FILTER_BITS = 1 << 26
_HASH_MULTIPLIER = 0x1E3779B97F4A7C15

log = logging.getLogger(__name__)


def find_copies(
    documents: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    min_copied_words: int = MIN_COPIED_WORDS,
) -> DataFrame:
    """Return the highest-scoring copy for each matching pair of document and benchmark item.

    ``benchmark`` has ``item_id`` and ``text``. Words are case-insensitive runs of letters and digits. Each output row
    has ``doc_id``, ``text_hash``, ``item_id``, the alignment ``score``, ``similarity`` (the score as a fraction of the
    item's maximum), and the copy's 0-based ``first_word`` and ``last_word`` positions in the document.

    Items with identical words are deduplicated, keeping the minimum id. Items from :func:`find_inconclusive_items`
    never match. Duplicate documents produce a single row, and ties are broken by earliest position.
    """
    with scratch_scope(documents.sparkSession) as persist_result:
        texts = select_keyed_texts(documents)
        items = materialize(_prepare_benchmark_items(benchmark), "items")
        frequencies = _compute_word_log_frequencies(texts, items)
        items_with_rarity = materialize(_with_rarity(items, frequencies), "rated-items")
        if n_inconclusive := items_with_rarity.filter("NOT is_rare").count():
            log.warning(
                "%d benchmark items could stand in any text and are not looked for",
                n_inconclusive,
            )
        items = items_with_rarity.filter("is_rare")
        seeds = materialize(_select_rare_seeds(items, frequencies), "seeds")
        passages = materialize(_extract_passages(texts, seeds), "passages")

        aligned = _align_candidates(_find_candidates(passages, seeds, items))
        scored = aligned.withColumn(
            "similarity", col("score") / (MATCH * col("item_length"))
        )
        copies = scored.filter(
            (col("similarity") >= min_similarity)
            | (col("score") >= MATCH * min_copied_words)
        )
        copy_struct = struct("score", "similarity", "first_word", "last_word")
        best_copy = max_by(copy_struct, struct("score", -col("first_word"))).alias(
            "best"
        )
        return persist_result(
            copies.groupBy(*DOCUMENT_KEY, "item", "item_id")
            .agg(best_copy)
            .select(*DOCUMENT_KEY, "item_id", "best.*"),
            "copies",
        )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, **thresholds: float
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the most similar :func:`find_copies` match for each row.

    Ties are broken by lowest ``item_id``. The match columns are null for uncontaminated, null or empty texts.

    Null or duplicate ids, duplicate rows and very long texts are all supported. Extra columns are ignored, and empty
    input produces an empty result.
    """
    copy_struct = struct("item_id", "score", "similarity", "first_word", "last_word")
    closest_copy = min_by(copy_struct, struct(-col("similarity"), copy_struct)).alias(
        "closest"
    )
    matches = (
        find_copies(documents, benchmark, **thresholds)
        .groupBy(*DOCUMENT_KEY)
        .agg(count("*").alias("n_items"), closest_copy)
    )
    flagged = lookup(
        documents.select(*get_key_columns(documents)),
        matches,
        DOCUMENT_KEY,
        nulls_match=True,
    ).fillna({"n_items": 0})
    return flagged.selectExpr(
        "doc_id", "n_items > 0 AS contaminated", "n_items", "closest.*"
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **thresholds: float
) -> DataFrame:
    """Drop documents in which :func:`find_copies` finds a match, preserving all columns.

    Null and empty texts are kept, long texts are searched in full, and duplicate rows are kept or dropped together.
    Extra columns may have any name, and empty input produces an empty result.
    """
    return exclude_documents(documents, find_copies(documents, benchmark, **thresholds))


def find_inconclusive_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return ``item_id`` and ``n_words`` for items whose text is too common for a match to indicate contamination.

    This is not just a length check: three rare words can be conclusive, while five very common words, or none, are not.
    """
    with scratch_scope(documents.sparkSession) as persist_result:
        items = materialize(_prepare_benchmark_items(benchmark), "items")
        items_with_rarity = _with_rarity(
            items, _compute_word_log_frequencies(select_keyed_texts(documents), items)
        )
        return persist_result(
            items_with_rarity.filter("NOT is_rare").selectExpr(
                "item_id", "size(item_words) AS n_words"
            ),
            "unjudged-items",
        )


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize into lowercase words and return hashes and offsets. Each Han or kana character is a separate word."""
    raw_tokens = split_words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(raw_tokens.vocabulary), r"[^\pL\pM\pN]+", " "
    )
    words = raw_tokens.respelled(
        pc.replace_substring_regex(
            normalized, r"([\p{Han}\p{Hiragana}\p{Katakana}])", r" \1 "
        )
    )
    return words.hashes(), words.offsets


def _prepare_benchmark_items(benchmark: DataFrame) -> DataFrame:
    texts = benchmark.select(col("item_id").cast("long"), sanitize_text().alias("text"))
    tokenized = map_column(
        texts,
        "text",
        lambda batch: {"item_words": as_list_array(*_words(batch))},
        "item_words array<long>",
    )
    deduplicated = tokenized.groupBy("item_words").agg(
        F.min("item_id").alias("item_id")
    )
    return deduplicated.withColumn("item", xxhash64("item_words"))


def _with_rarity(items: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Add ``is_rare`` based on each item's full text. An item with a word absent from the corpus is always rare."""
    words = lookup(
        items.select("item", explode("item_words").alias("word")), frequencies, ["word"]
    )
    is_rare = (F.sum("log_chance") <= math.log(MAX_SEED_PROBABILITY)) | bool_or(
        isnull("log_chance")
    )
    return items.join(
        words.groupBy("item").agg(is_rare.alias("is_rare")), "item", "left"
    ).fillna({"is_rare": False})


def _max_insertions() -> Column:
    """Return the number of inserted words beyond which the gap penalty cancels out an item's maximum score."""
    return (MATCH + 1) * F.size("item_words")


def _hash_ngrams(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each seed shape, yield its relative word offsets and the n-gram hash at every position where it fits."""
    for size, stride in SEED_SHAPES:
        word_offsets = stride * np.arange(size)
        hashes = words[: max(len(words) - word_offsets[-1], 0)].copy()
        for offset in word_offsets[1:]:
            hashes *= _HASH_MULTIPLIER
            hashes += words[offset:][: len(hashes)]
        yield word_offsets, hashes


def _build_bloom_filter(hashes: DataFrame) -> Broadcast:
    """Build and broadcast an 8 MB Bloom filter with two bits per hash. False positives only affect performance."""
    hash_half = explode(array(hashes[0], shiftright(hashes[0], 32))).alias("half")
    bits = hashes.select(hash_half).select(
        pmod("half", lit(_BLOOM_FILTER_BITS)).alias("bit")
    )
    bitmasks = (
        bits.groupBy(expr("bit div 64"))
        .agg(expr("bit_or(shiftleft(1L, CAST(bit % 64 AS int)))"))
        .toArrow()
    )
    bitmap = np.zeros(_BLOOM_FILTER_BITS // 64, np.int64)
    bitmap[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(bitmap)


def _might_contain(hashes: np.ndarray, bloom_filter: Broadcast) -> np.ndarray:
    def is_bit_set(hash_halves: np.ndarray) -> np.ndarray:
        return (
            bloom_filter.value[(hash_halves & (_BLOOM_FILTER_BITS - 1)) >> 6]
            >> (hash_halves & 63)
            & 1
        ).astype(bool)

    mask = is_bit_set(hashes)
    mask[mask] = is_bit_set(hashes[mask] >> 32)
    return mask


def _compute_word_log_frequencies(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Compute the log relative frequency of each benchmark word in the corpus."""
    bloom_filter = _build_bloom_filter(items.select(explode("item_words")))

    def count_batch(batch: pa.RecordBatch) -> dict:
        hashes, _ = _words(batch["text"])
        word_counts = pa.array(
            hashes[_might_contain(hashes, bloom_filter)]
        ).value_counts()
        # A sentinel row with a null word holds the total word count.
        words = pa.concat_arrays([word_counts.field("values"), pa.nulls(1, pa.int64())])
        return {
            "word": words,
            "count": np.append(word_counts.field("counts"), len(hashes)),
        }

    partial_counts = map_batches(
        texts.select("text"), count_batch, "word long, count long"
    )
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
    )
    total = (counts.agg(F.max("count")).first()[0] or 0) + _PRIOR_WORDS
    return counts.dropna().select(
        "word", F.log(col("count") / total).alias("log_chance")
    )


def _select_rare_seeds(items: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Select each item's rare n-grams, plus the rarer half of each shape so that items of common words get seeds too.

    These are selected regardless of how many items share them. Items with template text also get the top half of a
    second ranking that puts non-template n-grams first.
    """

    def extract_ngrams(batch: pa.RecordBatch) -> dict:
        words = as_numpy(batch["item_words"].flatten())
        offsets = as_numpy(batch["item_words"].offsets)
        n_remaining = count_remaining_words(offsets)
        columns = []
        for word_offsets, hashes in _hash_ngrams(words):
            starts = np.flatnonzero(n_remaining > word_offsets[-1])
            ngram_words = as_list_array(
                words[starts[:, None] + word_offsets].ravel(),
                len(word_offsets) * np.arange(len(starts) + 1),
            )
            shape_ids = pa.array(np.full(len(starts), len(columns)))
            columns.append(
                (
                    batch["item"].take(offsets_to_segment_ids(offsets)[starts]),
                    pa.array(hashes[starts]),
                    ngram_words,
                    shape_ids,
                )
            )
        return dict(
            zip(
                ("item", "seed", "words", "shape"), map(pa.concat_arrays, zip(*columns))
            )
        )

    item_ngrams = map_batches(
        items, extract_ngrams, "item long, seed long, words array<long>, shape long"
    ).distinct()
    item_counts = item_ngrams.groupBy("seed", "words").agg(
        count_distinct("item").alias("items")
    )
    seed_words = lookup(
        item_counts.select("seed", "items", explode("words").alias("word")),
        frequencies,
        ["word"],
    )
    seed_stats = seed_words.groupBy(
        "seed", (col("items") > TEMPLATE_ITEM_THRESHOLD).alias("is_template")
    ).agg(
        count("*").alias("size"),
        count("log_chance").alias("known"),
        F.sum("log_chance").alias("log_chance"),
    )
    # Drop n-grams with a word absent from the corpus, since they cannot match.
    candidates = lookup(
        item_ngrams.drop("words"), seed_stats.filter("known = size"), ["seed"], "inner"
    )
    shape_window = Window.partitionBy("item", "shape")
    log_prob = F.round("log_chance", 6)
    rank = least(
        *(
            percent_rank().over(shape_window.orderBy(*order))
            for order in ([log_prob], ["is_template", log_prob])
        )
    )
    is_rare = col("log_chance") <= math.log(MAX_SEED_PROBABILITY)
    seeds = (
        candidates.withColumn("rank", rank)
        .filter(is_rare | (col("rank") <= 0.5))
        .select("item", "seed", "size")
    )
    item_sizes = items.select(
        "item",
        F.size("item_words").alias("length"),
        ceil(log2(_max_insertions())).alias("reach_bits"),
    )
    return (
        seeds.distinct()
        .join(item_sizes, "item")
        .selectExpr("item", "seed", "reach_bits", "size = length AS is_whole")
    )


def _extract_passages(texts: DataFrame, seeds: DataFrame) -> DataFrame:
    """Extract non-overlapping passages around potential seed matches, which are listed in ``hits``.

    The Bloom filter also stores each seed salted with its item's context radius (``2 ** reach_bits``), so a long item
    widens only its own passages.
    """
    salts = {
        bits: bits * _HASH_MULTIPLIER % 2**63
        for (bits,) in sorted(seeds.select("reach_bits").distinct().collect())
    }
    salt_map = map_from_arrays(
        *(lit(list(values)).cast("array<long>") for values in (salts, salts.values()))
    )
    bloom_filter = _build_bloom_filter(
        seeds.select(
            explode(array("seed", col("seed").bitwiseXOR(salt_map[col("reach_bits")])))
        )
    )

    def extract_batch(batch: pa.RecordBatch) -> dict:
        words, offsets = _words(batch["text"])
        n_remaining = count_remaining_words(offsets)
        matches = []
        for word_offsets, hashes in _hash_ngrams(words):
            positions = np.flatnonzero(_might_contain(hashes, bloom_filter))
            positions = positions[n_remaining[positions] > word_offsets[-1]]
            matches.append([positions, hashes[positions]])
        positions, hashes = np.unique(np.hstack(matches), axis=1)
        radius = np.zeros(len(positions), np.int64)
        for bits, salt in salts.items():
            radius[_might_contain(hashes ^ salt, bloom_filter)] = 1 << bits
        positions = positions[radius > 0]
        hashes = hashes[radius > 0]
        radius = radius[radius > 0]

        rows = np.searchsorted(offsets, positions, "right") - 1
        starts = np.minimum.accumulate(
            np.maximum(positions - radius, offsets[rows])[::-1]
        )[::-1]
        ends = np.maximum.accumulate(np.minimum(positions + radius, offsets[rows + 1]))
        hit_offsets = np.append(
            np.flatnonzero(starts >= np.append(0, ends[:-1])), len(positions)
        )
        rows, starts, ends = (
            rows[hit_offsets[:-1]],
            starts[hit_offsets[:-1]],
            ends[hit_offsets[1:] - 1],
        )
        hits = pa.StructArray.from_arrays(
            [hashes, positions - starts[offsets_to_segment_ids(hit_offsets)]],
            ["seed", "place"],
        )
        return {name: batch[name].take(rows) for name in DOCUMENT_KEY} | {
            "offset": starts - offsets[rows],
            "words": [words[start:end] for start, end in zip(starts, ends)],
            "hits": as_list_array(hits, hit_offsets),
        }

    schema = "doc_id long, text_hash long, offset long, words array<long>, hits array<struct<seed: long, place: long>>"
    return map_batches(texts, extract_batch, schema).withColumn(
        "passage", monotonically_increasing_id()
    )


def _find_candidates(
    passages: DataFrame, seeds: DataFrame, items: DataFrame
) -> DataFrame:
    """Pair items with passages that share at least two distinct seeds or a whole-item seed, trimmed around the hits."""
    hits = lookup(passages.select("passage", inline("hits")), seeds, ["seed"], "inner")
    has_enough_seeds = expr("min(seed) != max(seed) OR bool_or(is_whole) AS enough")
    spans = hits.groupBy("passage", "item").agg(
        has_enough_seeds, F.min("place").alias("first"), F.max("place").alias("last")
    )
    with_items = lookup(spans.filter("enough"), items, ["item"], "inner")
    pairs = lookup(with_items, passages.drop("hits"), ["passage"], "inner")
    start = greatest(col("first") - _max_insertions(), lit(0))
    context_words = F.slice(
        "words",
        (start + 1).cast("int"),
        (col("last") + _max_insertions() - start).cast("int"),
    )
    return pairs.select(
        *DOCUMENT_KEY,
        "item",
        "item_id",
        "item_words",
        (col("offset") + start).alias("offset"),
        context_words.alias("words"),
    )


def _align_candidates(candidates: DataFrame) -> DataFrame:
    def align_batch(batch: pa.RecordBatch) -> dict:
        item_words = as_numpy(batch["item_words"])
        offsets = as_numpy(batch["offset"])
        scores, starts, ends = (
            np.array(list(map(align, item_words, as_numpy(batch["words"]))))
            .reshape(-1, 3)
            .T
        )
        return {name: batch[name] for name in (*DOCUMENT_KEY, "item", "item_id")} | {
            "item_length": [len(words) for words in item_words],
            "score": scores,
            "first_word": offsets + starts,
            "last_word": offsets + ends - 1,
        }

    output_columns = (
        *DOCUMENT_KEY,
        "item",
        "item_id",
        "item_length",
        "score",
        "first_word",
        "last_word",
    )
    return map_batches(
        candidates, align_batch, ", ".join(f"{name} long" for name in output_columns)
    )
