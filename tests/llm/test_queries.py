"""Tests comparing the queries with their reference SQL, and end-to-end pipeline tests."""

import re

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from billherald.llm import queries, statements
from billherald.llm.feistel import Feistel
from billherald.llm.pseudonyms import rewrite
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    make_documents_df,
    generate_words,
)
from tests.support import make_arrow_table, session_settings

REFERENCE_SQL = {
    queries.katz_scores: statements.UNIGRAM_BASELINE_SQL,
    queries.url_verdicts: statements.LONGEST_SITE_RULES_SQL,
    queries.license_findings: statements.BASE_PHRASE_PLACES_SQL,
    queries.near_duplicate_groups: statements.NEAR_DUPLICATE_GROUPS_SQL,
    queries.benchmark_contamination: statements.VERBATIM_CONTAMINATION_SQL,
    queries.benchmark_rankings: statements.BENCHMARK_RANKINGS_SQL,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_root, query):
    assert_matches_sql(
        query(spark, f"{data_root}/sf0.01"), REFERENCE_SQL[query], f"{data_root}/sf0.01"
    )


def is_card(number):
    digits = [int(digit) for digit in number]
    luhn_sum = sum(digits[1::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[::2]
    )
    return 2 <= digits[0] <= 6 and luhn_sum % 10 == 0


def test_pseudonymization_replaces_only_pii_in_sample_table(spark, data_root):
    original_df = queries.read_table(
        spark, f"{data_root}/sf0.01", "documents"
    ).withColumnRenamed("text", "old")
    rows = (
        queries.pseudonymized_texts(spark, f"{data_root}/sf0.01")
        .join(original_df, "doc_id")
        .collect()
    )
    for row in rows:
        card_candidates = re.findall(r"\b\d{16}\b", row.old)
        pii_values = [
            *re.findall(r"\w+@\S+|555-\d{4}|\d+\.\d+\.\d+\.\d+", row.old),
            *filter(is_card, card_candidates),
        ]
        assert row.n_replaced == len(pii_values) and (pii_values or row.text == row.old)
        assert [
            value for value in pii_values + card_candidates if value in row.text
        ] == [n for n in card_candidates if not is_card(n)]
    assert sum(row.n_replaced for row in rows) > 50


def test_quality_classifications_match_sample_labels(spark, data_root):
    labels_df = queries.read_table(spark, f"{data_root}/sf0.01", "labels")
    classified_df = queries.quality_classifications(spark, f"{data_root}/sf0.01").join(
        labels_df, "doc_id"
    )
    keep_rates = dict(
        classified_df.selectExpr("quality", "int(keep) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rates[1] >= 0.99 and keep_rates[0] <= 0.1


def test_pipeline_applies_every_stage(spark, folder):
    benchmark_words = generate_words("item", 30)
    clean_rows = [
        (doc_id, " ".join(generate_words(doc_id, 150))) for doc_id in range(200)
    ] + EDGE_CASE_ROWS[-2:-1]
    # The email address is synthetic, and the low-quality text is intentionally corrupted.
    pii_row = (None, " ".join([*generate_words("private", 150), "ada@example.com"]))
    dropped_rows = [
        (300, "!! ".join(generate_words("junk", 80))),
        (301, clean_rows[0][1] + " ba"),
        (302, " ".join(generate_words("leak", 100) + benchmark_words)),
        clean_rows[1],
        *EDGE_CASE_ROWS[:3],
    ]
    make_documents_df(spark, [*clean_rows, pii_row, *dropped_rows]).write.parquet(
        f"{folder}/documents.parquet"
    )
    labels = make_arrow_table(
        "doc_id long, quality int",
        [dict(doc_id=doc_id, quality=1) for doc_id in range(150)],
    )
    pq.write_table(labels, f"{folder}/labels.parquet")
    pq.write_table(
        make_arrow_table(
            "item_id long, text string", [dict(text=" ".join(benchmark_words))]
        ),
        f"{folder}/benchmark.parquet",
    )

    with session_settings(
        spark,
        {
            queries.PSEUDONYM_KEY_SETTING: "made-up key",
            "spark.sql.shuffle.partitions": "2",
        },
    ):
        rows = corpus_pipeline.run(spark, folder).collect()
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path())
    expected = [*clean_rows, (None, rewrite(pii_row[1], Feistel(b"made-up key"))[0])]
    assert len(rows) == len(expected) and expected[-1] != pii_row
    assert {row.doc_id: row.token_ids for row in rows} == {
        doc_id: tokenizer.encode(text).ids for doc_id, text in expected
    }


@pytest.mark.parametrize(
    ("name", "stage"),
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_stage_returns_expected_schema_for_empty_input(spark, data_root, name, stage):
    empty_df = queries.read_table(spark, f"{data_root}/sf0.001", "documents").filter(
        "doc_id < 0"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        result_df = stage(spark, empty_df, f"{data_root}/sf0.001")
    token_dtypes = [
        ("doc_id", "bigint"),
        ("token_ids", "array<int>"),
        ("n_tokens", "bigint"),
    ]
    assert result_df.collect() == [] and result_df.dtypes == (
        token_dtypes if name == "tokens" else empty_df.dtypes
    )


def test_pseudonymize_stage_recomputes_n_chars(spark, folder):
    # The date is synthetic, and its pseudonym may have a different length.
    rows = corpus_pipeline.pseudonymize(
        spark,
        make_documents_df(spark, [(1, "May 25, 1985 😀"), *EDGE_CASE_ROWS]),
        folder,
    ).collect()
    assert [row.n_chars for row in rows] == [
        len(row.text or "") for row in rows
    ] and len(rows) == len(EDGE_CASE_ROWS) + 1
