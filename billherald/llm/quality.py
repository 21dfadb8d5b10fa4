"""Perplexity-based quality filtering with a language model trained on trusted text.

A Kneser-Ney model is trained on all trusted documents and used to score every document. Training texts are scored
leave-one-out, so they also estimate the perplexity of unseen high-quality text in each language. The threshold is
calibrated on these scores, so it does not shift with the fraction of low-quality documents and a clean corpus is
retained almost in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    sha2,
    sqrt,
    try_divide,
    unhex,
    when,
)

from billherald.llm.batches import offsets_to_segment_ids
from billherald.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_texts,
    sample_ids,
    exclude_documents,
)
from billherald.llm.kneser_ney import (
    ORDER,
    compute_perplexities,
    train_kneser_ney,
    unknown_perplexity,
)
from billherald.llm.words import lower_case_words, is_run_start
from billherald.operators.narrowing import split_by_bloom_filter
from billherald.operators.skew import lookup
from billherald.session import materialize, scratch_scope

QUANTILE = 0.95
MARGIN = 2.0
# Extra total surprisal allowed per text, in nats, so that two rare words don't get a one-line text rejected.
ALLOWANCE = 8.0
# Reference counts at which a language's observed median and quantile carry the same weight as their priors.
REFERENCES_FOR_MEDIAN = 20
REFERENCES_FOR_QUANTILE = 100

# Quantiles use perplexities rounded up into 1% buckets, so tasks can pre-aggregate counts before the shuffle.
_STEPS_PER_LOG_UNIT = 100
_TEXT_KEY = ["doc_id", "digest"]


def classify_quality(
    documents: DataFrame,
    trusted_ids: DataFrame,
    order: int = ORDER,
    quantile: float = QUANTILE,
    margin: float = MARGIN,
    max_training_documents: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``lang``, ``n_tokens``, ``perplexity``, ``threshold`` and ``keep`` per row.

    ``documents`` must include ``lang``, and ``trusted_ids`` lists the ``doc_id`` of known high-quality documents. The
    model is trained on their deduplicated texts, optionally limited by ``max_training_documents``. Training texts and
    their duplicates are scored leave-one-out, so all trusted documents also serve as *references* for calibration. A
    language's threshold is ``margin`` times the ``quantile`` of its reference perplexities, shrunk toward a prior whose
    weight decreases with the number of references. ``ALLOWANCE`` raises the threshold for very short texts. The
    threshold is inclusive.

    The prior starts from the language's median perplexity, which represents high-quality text as long as fewer than
    half of the documents are low quality. This is blended in the same way with the reference median, then scaled by the
    quantile-to-median ratio pooled across languages. Neither the median nor the quantile is scaled more than halfway,
    in log space, toward the out-of-vocabulary perplexity typical of low-quality text. However, the prior is at least
    ``margin`` times the median, so languages unknown to the model are retained.

    Null or empty texts have no words and are rejected. A null language forms its own group. Null IDs are never trusted,
    and duplicate rows get the same result. If there is no trusted text, every document with words is kept.

    Long texts are never truncated, extra columns are ignored, and empty input produces an empty result.
    """
    with scratch_scope(documents.sparkSession) as persist_result:
        distinct_trusted_ids = (
            trusted_ids.select(col("doc_id").cast("long")).dropna().distinct()
        )
        texts = select_keyed_texts(documents, "lang").withColumn(
            "digest", unhex(sha2("text", 256))
        )
        training_ids = (
            distinct_trusted_ids
            if max_training_documents is None
            else sample_ids(distinct_trusted_ids, max_training_documents)
        )
        training_keys = _find_exact_duplicates(training_ids, texts)
        # Shuffle only training texts and a few Bloom filter false positives. The rest are tokenized directly from the scan.
        candidates, non_candidates = split_by_bloom_filter(
            texts, training_keys, ["doc_id"]
        )
        training_texts = candidates.join(
            training_keys.filter("is_first"), _TEXT_KEY
        ).dropDuplicates(_TEXT_KEY)
        model = train_kneser_ney(
            training_texts.select("text"), order, words_with_repeats_marked
        )

        flagged = lookup(
            candidates,
            training_keys.select(*_TEXT_KEY, lit(True).alias("learned")),
            _TEXT_KEY,
            nulls_match=True,
        )
        candidate_scores = compute_perplexities(
            flagged.drop("digest"), model, leave_out="learned"
        ).drop("learned")
        scores = candidate_scores.unionByName(
            compute_perplexities(non_candidates.drop("digest"), model)
        )

        has_words = col("n_tokens") > 1
        non_empty = lookup(
            scores.filter(has_words),
            distinct_trusted_ids.withColumn("is_reference", lit(True)),
            ["doc_id"],
        )
        thresholds = _threshold_by_language(
            non_empty, quantile, margin, unknown_perplexity(model)
        )
        threshold = col("threshold") * exp(ALLOWANCE / col("n_tokens"))
        with_thresholds = lookup(
            scores, thresholds, ["lang"], nulls_match=True
        ).withColumn("threshold", threshold)
        should_keep = (has_words & (col("perplexity") <= col("threshold"))).alias(
            "keep"
        )
        return persist_result(
            with_thresholds.select(
                *DOCUMENT_KEY,
                "lang",
                "n_tokens",
                "perplexity",
                "threshold",
                should_keep,
            ),
            "quality",
        )


def drop_low_quality(
    documents: DataFrame, trusted_ids: DataFrame, **settings: float
) -> DataFrame:
    """Return the documents accepted by :func:`classify_quality`, preserving all columns regardless of name.

    Null and empty texts are dropped, long texts are scored in full, and duplicate rows are kept or dropped together.
    Empty input produces an empty result.
    """
    return exclude_documents(
        documents,
        classify_quality(documents, trusted_ids, **settings).filter("NOT keep"),
        "lang",
    )


def words_with_repeats_marked(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize into lowercase word hashes, giving each consecutive repetition of a word a distinct hash.

    The model then learns "had had" like any other bigram, while a long run of a common word gets a high perplexity.
    """
    hashes, offsets = lower_case_words(texts)
    positions = np.arange(len(hashes))
    run_starts = np.maximum.accumulate(
        np.where(
            is_run_start(hashes) | is_run_start(offsets_to_segment_ids(offsets)),
            positions,
            0,
        )
    )
    return hashes ^ (positions - run_starts), offsets


def _find_exact_duplicates(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``digest`` for rows sharing a text with any of ``ids``. ``is_first`` flags one per text."""
    keys = materialize(texts.select(*_TEXT_KEY), "text-digests")
    first_ids = (
        keys.join(ids, "doc_id", "left_semi")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"))
    )
    duplicates = lookup(keys, first_ids, ["digest"], "inner").selectExpr(
        *_TEXT_KEY, "doc_id = first_id AS is_first"
    )
    return materialize(duplicates.distinct(), "learned-texts")


def _threshold_by_language(
    scores: DataFrame, quantile: float, margin: float, oov_perplexity: float
) -> DataFrame:
    """Compute each language's perplexity threshold. ``is_reference`` is true for trusted documents, otherwise null."""
    lang_window = Window.partitionBy("lang")

    def bucket_at_or_above(fraction: float, count_col: str) -> Column:
        total = F.sum(count_col).over(lang_window)
        return when(
            (total > 0)
            & (F.sum(count_col).over(lang_window.orderBy("step")) >= fraction * total),
            col("step"),
        )

    bucket = ceil(log("perplexity") * _STEPS_PER_LOG_UNIT).alias("step")
    histogram = scores.groupBy("lang", bucket).agg(
        count_if("is_reference").alias("references"), count("*").alias("all")
    )
    quantile_cols = {
        f"median_of_{count_col}": bucket_at_or_above(0.5, count_col)
        for count_col in ("references", "all")
    }
    quantile_cols["high"] = bucket_at_or_above(quantile, "references")
    quantile_aggs = [
        exp(F.min(name) / _STEPS_PER_LOG_UNIT).alias(name) for name in quantile_cols
    ]
    summary = (
        histogram.withColumns(quantile_cols)
        .groupBy("lang")
        .agg(F.sum("references").alias("references"), *quantile_aggs)
    )
    lang_stats = materialize(summary, "languages")

    num_references = col("references")

    def shrink_to_prior(observed: Column, prior: Column, prior_weight: int) -> Column:
        return prior * F.pow(
            coalesce(observed / prior, lit(1.0)),
            num_references / (num_references + prior_weight),
        )

    def scale_with_cap(perplexity: Column, factor: float) -> Column:
        return perplexity * least(
            lit(factor), sqrt(greatest(oov_perplexity / perplexity, lit(1.0)))
        )

    log_spread = try_divide(
        F.sum(expr("ln(high / median_of_references)") * num_references),
        F.sum(num_references),
    )
    spread = lang_stats.agg(coalesce(exp(log_spread), lit(1.0))).first()[0]
    median = shrink_to_prior(
        col("median_of_references"), col("median_of_all"), REFERENCES_FOR_MEDIAN
    )
    prior_threshold = greatest(margin * median, scale_with_cap(median, margin * spread))
    threshold = shrink_to_prior(
        scale_with_cap(col("high"), margin), prior_threshold, REFERENCES_FOR_QUANTILE
    )
    return lang_stats.select("lang", threshold.alias("threshold"))
