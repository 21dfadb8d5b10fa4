"""Tests that the quality classifier keeps unseen prose and rejects low-quality text."""

import math
from collections import defaultdict
from statistics import geometric_mean

import pytest

from billherald.llm import quality
from billherald.llm.documents import read_table
from billherald.llm.kneser_ney import ORDER, train_kneser_ney, unknown_perplexity
from billherald.llm.quality import (
    classify_quality,
    drop_low_quality,
    words_with_repeats_marked,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_documents_equal,
    make_documents_df,
    generate_words,
)
from tests.support import make_df, session_settings

ENGLISH_ROWS = [
    (number, " ".join(generate_words(number, 150)), "en") for number in range(300)
]
# A second, highly inflected language, which is harder to predict.
INFLECTED_ROWS = [
    (
        doc_id,
        " ".join(
            f"{word}{len(word) * position % 7}"
            for position, word in enumerate(generate_words(doc_id, 150))
        ),
        None,
    )
    for doc_id in range(300, 500)
]
UNTRUSTED_LANGUAGE_ROWS = [
    (doc_id, " ".join(generate_words(doc_id, 50)).replace("a", "ä"), "fi")
    for doc_id in range(500, 510)
]
# Intentionally corrupted prose.
LOW_QUALITY_ROWS = [
    (600, "!! ".join(generate_words(600, 80)), "en"),
    (601, " | ".join(generate_words(601, 80)), "en"),
    (602, " ".join(["ba"] * 80), "en"),
    (602, " ".join(["ba"] * 80), "en"),
    (None, "### ".join(generate_words(603, 80)), "en"),
    (299, "$$$ ".join(generate_words(604, 80)), "en"),
]
CLEAN_ROWS = ENGLISH_ROWS + INFLECTED_ROWS + UNTRUSTED_LANGUAGE_ROWS


@pytest.fixture(autouse=True)
def few_shards(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def trusted(spark):
    ids = [None, 1, 1, 77_777, *range(250), *range(300, 450)]
    return make_df(spark, "doc_id long", [dict(doc_id=doc_id) for doc_id in ids])


def test_drops_only_low_quality_and_empty_documents(spark, trusted):
    long_text_row = EDGE_CASE_ROWS[-2]
    filtered_df = drop_low_quality(
        make_documents_df(
            spark, [*CLEAN_ROWS, long_text_row, *LOW_QUALITY_ROWS, *EDGE_CASE_ROWS[:3]]
        ),
        trusted,
    )
    assert_documents_equal(spark, filtered_df, [*CLEAN_ROWS, long_text_row])


def test_classifies_every_row_with_per_language_threshold(spark, trusted):
    rows = classify_quality(
        make_documents_df(spark, CLEAN_ROWS + EDGE_CASE_ROWS),
        trusted,
        max_training_documents=150,
    ).collect()
    assert sorted(str(row.doc_id) for row in rows) == sorted(
        str(row[0]) for row in CLEAN_ROWS + EDGE_CASE_ROWS
    )
    thresholds = {row.lang: row.threshold for row in rows if row.n_tokens == 151}
    assert thresholds[None] > 1.5 * thresholds["en"]
    assert all(
        row.keep == (row.n_tokens > 1 and row.perplexity <= row.threshold)
        for row in rows
    )


def reference_thresholds(rows, reference_ids, oov_perplexity):
    def perplexity_quantile(quantile, group_rows):
        perplexities = sorted(row.perplexity for row in group_rows)
        return math.exp(
            math.ceil(
                100
                * math.log(perplexities[math.ceil(quantile * len(perplexities)) - 1])
            )
            / 100
        )

    def scale_with_cap(perplexity, factor):
        return min(
            factor * perplexity,
            max(perplexity, geometric_mean([perplexity, oov_perplexity])),
        )

    rows_by_language = defaultdict(list)
    references = defaultdict(list)
    thresholds = {}
    for row in rows:
        rows_by_language[row.lang].append(row)
        references[row.lang] += [row] * (row.doc_id in reference_ids)
    spread = geometric_mean(
        perplexity_quantile(quality.QUANTILE, ref_rows)
        / perplexity_quantile(0.5, ref_rows)
        for ref_rows in references.values()
        for _ in ref_rows
    )
    for language, ref_rows in references.items():
        language_median = perplexity_quantile(0.5, rows_by_language[language])
        median = geometric_mean(
            [perplexity_quantile(0.5, ref_rows) for _ in ref_rows]
            + [language_median] * quality.REFERENCES_FOR_MEDIAN
        )
        prior_threshold = max(
            quality.MARGIN * median, scale_with_cap(median, quality.MARGIN * spread)
        )
        observed_thresholds = [
            scale_with_cap(
                perplexity_quantile(quality.QUANTILE, ref_rows), quality.MARGIN
            )
            for _ in ref_rows
        ]
        thresholds[language] = geometric_mean(
            observed_thresholds + [prior_threshold] * quality.REFERENCES_FOR_QUANTILE
        )
    return thresholds


def test_thresholds_and_verdicts_match_sort_based_reference(spark, trusted):
    # Reassign some documents to a language with few references, and others to one with only trusted documents.
    training_ids = {
        row.doc_id
        for row in trusted.filter(
            "doc_id IS NOT NULL AND hash(doc_id) % 2 = 0"
        ).collect()
    }
    language_overrides = dict.fromkeys(range(240, 260), "sco") | dict.fromkeys(
        sorted(training_ids)[:3], "fy"
    )
    documents_df = make_documents_df(
        spark,
        [
            (doc_id, text, language_overrides.get(doc_id, lang))
            for doc_id, text, lang in CLEAN_ROWS + LOW_QUALITY_ROWS
        ]
        + EDGE_CASE_ROWS[:5],
    )
    trusted_texts_df = (
        documents_df.join(trusted, "doc_id", "left_semi").select("text").distinct()
    )
    oov_perplexity = unknown_perplexity(
        train_kneser_ney(trusted_texts_df, ORDER, words_with_repeats_marked)
    )

    rows = classify_quality(documents_df, trusted).collect()
    reference_ids = {row.doc_id for row in trusted.dropna().collect()}
    thresholds_by_language = reference_thresholds(
        [row for row in rows if row.n_tokens > 1], reference_ids, oov_perplexity
    )
    expected = [
        thresholds_by_language[row.lang] * math.exp(quality.ALLOWANCE / row.n_tokens)
        for row in rows
    ]
    assert len(thresholds_by_language) == 5 and [
        row.threshold for row in rows
    ] == pytest.approx(expected, rel=1e-9)
    verdicts = [
        row.n_tokens > 1 and row.perplexity <= threshold
        for row, threshold in zip(rows, expected)
    ]
    assert [row.keep for row in rows] == verdicts and verdicts.count(False) >= len(
        LOW_QUALITY_ROWS
    )


@pytest.mark.parametrize("n_trusted", [0, 4])
def test_drops_low_quality_in_language_with_few_trusted_documents(
    spark, trusted, n_trusted
):
    rare_language_rows = [
        (doc_id, " ".join(generate_words(doc_id, 150)), "sco")
        for doc_id in range(700, 720)
    ]
    # Synthetic prose, intentionally corrupted.
    corrupted_rows = [
        (doc_id, "!! ".join(generate_words(doc_id, 80)), "sco")
        for doc_id in range(720, 728)
    ]
    extra_trusted_df = make_df(
        spark,
        "doc_id long",
        [dict(doc_id=row[0]) for row in rare_language_rows[:n_trusted]],
    )
    filtered_df = drop_low_quality(
        make_documents_df(spark, CLEAN_ROWS + rare_language_rows + corrupted_rows),
        trusted.union(extra_trusted_df),
    )
    assert_documents_equal(spark, filtered_df, CLEAN_ROWS + rare_language_rows)


@pytest.mark.parametrize("n_references", [0, 5, 20])
def test_drops_low_quality_in_unseen_language_of_sample_table(
    spark, data_root, n_references
):
    documents_df, labels_df = (
        read_table(spark, f"{data_root}/sf0.1", name)
        for name in ("documents", "labels")
    )
    high_quality_df = (
        labels_df.filter("quality = 1")
        .join(documents_df, "doc_id")
        .select("doc_id", "lang")
    )
    references_df = (
        high_quality_df.filter("lang = 'es' AND hash(doc_id) % 2 != 0")
        .orderBy("doc_id")
        .limit(n_references)
    )
    trusted_df = high_quality_df.filter("lang != 'es'").union(references_df)
    classified_df = (
        classify_quality(documents_df, trusted_df)
        .filter("lang = 'es'")
        .join(labels_df, "doc_id")
    )
    keep_rates = dict(
        classified_df.selectExpr("quality", "int(keep) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rates[0] < 0.1 and keep_rates[1] > 0.99


def test_training_documents_do_not_lower_threshold_of_low_resource_language(
    spark, trusted
):
    training_ids = [
        row.doc_id
        for row in trusted.filter(
            "doc_id BETWEEN 2 AND 249 AND hash(doc_id) % 2 = 0"
        ).take(7)
    ]
    language_overrides = dict.fromkeys(
        [*training_ids[:5], 290, 291], "sco"
    ) | dict.fromkeys(training_ids[5:], "fy")
    rows = [
        (doc_id, text, language_overrides.get(doc_id, lang))
        for doc_id, text, lang in CLEAN_ROWS
    ]
    assert_documents_equal(
        spark, drop_low_quality(make_documents_df(spark, rows), trusted), rows
    )


def test_duplicate_training_texts_do_not_change_perplexity(spark, trusted):
    training_filter = "hash(doc_id) % 2 = 0"
    new_ids_df = (
        spark.range(1000, 1200).selectExpr("id AS doc_id").filter(training_filter)
    )
    original_ids = [
        row.doc_id
        for row in trusted.filter(
            f"doc_id BETWEEN 2 AND 249 AND {training_filter}"
        ).take(30)
    ]
    duplicates = [
        (row.doc_id, *CLEAN_ROWS[original_ids[i % 30]][1:])
        for i, row in enumerate(new_ids_df.collect())
    ]
    baseline, with_duplicates = (
        dict(
            classify_quality(df, trusted.union(new_ids_df))
            .filter("doc_id < 1000")["doc_id", "perplexity"]
            .collect()
        )
        for df in (
            make_documents_df(spark, CLEAN_ROWS),
            make_documents_df(spark, CLEAN_ROWS + duplicates),
        )
    )
    assert with_duplicates == pytest.approx(baseline)


def test_trains_on_every_document_of_large_trusted_set(spark):
    # Each trusted text has a unique word and a probe document containing it. The last probe is out of vocabulary.
    count = 20_000
    training_rows = [(i, f"w{i} follows") for i in range(count)]
    probe_rows = [(count + i, f"w{i}") for i in range(count + 1)]
    classified_df = classify_quality(
        make_documents_df(spark, training_rows + probe_rows),
        spark.range(count).toDF("doc_id"),
    )
    *known_perplexities, oov_perplexity = (
        row.perplexity
        for row in classified_df.filter(f"doc_id >= {count}")
        .orderBy("doc_id")
        .collect()
    )
    assert (
        sum(perplexity < 0.99 * oov_perplexity for perplexity in known_perplexities)
        == count
    )


def test_trusted_text_and_untrusted_duplicates_have_same_perplexity(spark, trusted):
    duplicates = [(doc_id, *ENGLISH_ROWS[5][1:]) for doc_id in (5, 900, None)]
    rows = classify_quality(
        make_documents_df(spark, ENGLISH_ROWS + duplicates), trusted
    ).collect()
    perplexities = [row.perplexity for row in rows if row.doc_id in (5, 900, None)]
    assert perplexities == pytest.approx([perplexities[0]] * 4, rel=1e-9)


def test_threshold_is_inclusive(spark, trusted, monkeypatch):
    monkeypatch.setattr(quality, "ALLOWANCE", 0.0)
    (row,) = classify_quality(
        make_documents_df(spark, ENGLISH_ROWS[:1]), trusted.limit(0), margin=1.0
    ).collect()
    assert row.perplexity == row.threshold and row.keep


def test_keeps_all_non_empty_documents_without_trusted_text(spark, trusted):
    assert_documents_equal(
        spark,
        drop_low_quality(
            make_documents_df(spark, LOW_QUALITY_ROWS + EDGE_CASE_ROWS[:1]),
            trusted.limit(0),
        ),
        LOW_QUALITY_ROWS,
    )


def test_handles_empty_input(spark, trusted):
    assert_documents_equal(
        spark, drop_low_quality(make_documents_df(spark, []), trusted), []
    )
