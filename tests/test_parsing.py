"""JSON and CSV parsing is exact for any input size or session config. Many inputs are deliberately malformed."""

import json
import random
from decimal import Decimal

import pytest
from pyspark.sql.functions import rpad

from billherald.functions import parsing
from billherald.operators.validation import validate_contexts
from billherald.operators.work import triage_items
from billherald.plans.gather import gather_json_files
from billherald.plans.queue import WorkQueue
from billherald.queries import files
from billherald.queries.example import RUN, WORK_KEY
from billherald.sources.exports import read_candidates_csv
from billherald.sources.schemas import CREDIT_LAYOUT
from tests.builders import work_item
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    make_df,
    collect_records,
    session_settings,
)

EXPECTED_VERDICTS = {
    '{"BAN": "1", "NOTE": 1, "NOTE": 2}': "ACCEPTED",
    '{"BAN": "1", "CREDIT_DETAILS": [{"CREDIT_AMOUNT": "n/a", "CREDIT_AMOUNT": -12345678901.25}]}': "ACCEPTED",
    '{"BAN": "1"},"end of text"': "INVALID",
    '{"BAN": "1"},0] and more': "INVALID",
    '{"BAN": "1"},"other": 2': "INVALID",
    "{'BAN': '1'}": "INVALID",
}
ITEMS = [
    {**work_item(-1 - index), "source_context": text}
    for index, text in enumerate(EXPECTED_VERDICTS)
]


def test_accepts_duplicate_keys_and_rejects_trailing_text_regardless_of_session_config(
    spark,
):
    with session_settings(spark, {"spark.sql.variant.allowDuplicateKeys": "false"}):
        items = make_df(spark, "work_items", ITEMS)
        triaged_rows = (
            triage_items(items).orderBy("message_seq", ascending=False).collect()
        )
        assert [row.verdict for row in triaged_rows] == list(EXPECTED_VERDICTS.values())
        assert triaged_rows[1].candidate.detail_total == Decimal("-12345678901.25")
        assert validate_contexts(items, ["BAN"]).filter("is_valid").count() == 2


def test_large_input_parser_matches_default_parser(
    spark, odd_rows, odd_dir, monkeypatch
):
    items = make_df(spark, "work_items", odd_rows["work_items"] + ITEMS)
    expected = collect_records(triage_items(items))
    monkeypatch.setattr(parsing, "MAX_BYTES_PARSED_AT_ONCE", 0)
    assert_same_rows(collect_records(triage_items(items)), expected)
    assert_matches_reference_sql(
        files.read_candidates_json(spark, odd_dir), "read_candidates_json", odd_dir
    )


SCALARS = r"""
    null true 0 -0 7 -1.25 1.10 1e2 1E400 0.125 123456789012345678901234567890123456789012 "" "x" "-2.50" "2026-02-30"
    "2026-2-3" "[]" "\u005b]" "{}" "[{\"CREDIT_AMOUNT\":1}]" "\ud800" "é😀\n" "a\\" "\"[" [] {}
""".split()
KEYS = r"""
    CREDIT_DETAILS CREDIT_DETAILS CREDIT_DETAIL\u0053 credit_details CREDIT_AMOUNT CREDIT_AMOUNT BAN
    CURRENT_BILL_CYCLE_DATE CURRENT_PROMO_COUNT value
""".split()


def generate_candidate_json(rng):
    """Generate candidate JSON with duplicate keys and mixed value types, occasionally corrupted at one position."""

    def gen_value(depth):
        return rng.choice(
            [gen_scalar] * 2 + [gen_array, gen_array, gen_object] * (depth < 3)
        )(depth + 1)

    def gen_scalar(_):
        return rng.choice(SCALARS)

    def gen_array(depth):
        return (
            "["
            + ",".join(
                rng.choice([gen_object] * 5 + [gen_value])(depth + 1)
                for _ in range(rng.randrange(3))
            )
            + "]"
        )

    def gen_object(depth):
        return (
            "{"
            + ", ".join(
                f'"{rng.choice(KEYS)}": {gen_value(depth)}'
                for _ in range(rng.randrange(5))
            )
            + "}"
        )

    text = rng.choice([gen_object] * 12 + [gen_value])(0)
    position = rng.randrange(len(text))
    mutation = rng.choice(["", ",", '"', "}", "]", "\\", "\t", "0", "NaN", "/**/"])
    return rng.choice(
        [text] * 4 + [text[:position] + mutation + text[position + rng.randrange(2) :]]
    )


def test_large_input_parser_matches_default_parser_on_fuzzed_json(spark, monkeypatch):
    rng = random.Random(6)
    rows = [
        {**work_item(seq), "source_context": generate_candidate_json(rng)}
        for seq in range(20_000)
    ]
    items = make_df(spark, "work_items", rows)

    def triage_and_validate():
        return collect_records(triage_items(items)) + collect_records(
            validate_contexts(items, ["BAN", "CREDIT_DETAILS"])
        )

    expected = triage_and_validate()
    monkeypatch.setattr(parsing, "MAX_BYTES_PARSED_AT_ONCE", 0)
    assert_same_rows(triage_and_validate(), expected)
    assert {row.get("problem") for row in expected} == {
        None,
        "NOT_A_RECORD",
        "BAD_DETAILS",
        "BAD_DATE",
        "BAD_NUMBER",
    }


def test_duplicate_details_key_uses_last_value_regardless_of_padding(spark):
    details = '[{"CREDIT_AMOUNT":1}]'
    cases = {
        (details, '"x"'): "INVALID",
        ('"x"', details): "ACCEPTED",
        (details, json.dumps(details)): "INVALID",
    }
    documents = (
        f'{{"CREDIT_DETAILS":{first},"CREDIT_DETAILS":{last}}}' for first, last in cases
    )
    items = make_df(
        spark,
        "work_items",
        [{**work_item(n), "source_context": text} for n, text in enumerate(documents)],
    )
    for length in (100, parsing.MAX_BYTES_PARSED_AT_ONCE + 1):
        triaged_df = triage_items(
            items.repartition(8).withColumn(
                "source_context", rpad("source_context", length, " ")
            )
        )
        assert dict(triaged_df.select("message_seq", "verdict").collect()) == dict(
            enumerate(cases.values())
        )


def test_publishes_every_object_from_140_mb_file(spark, tmp_path):
    candidates = [
        {"BAN": str(number), "NOTE": "x" * 10_000} for number in range(14_000)
    ]
    (tmp_path / "credits_large.json").write_text(json.dumps(candidates))
    queue = WorkQueue(spark, str(tmp_path / "queue"), WORK_KEY)
    gather_json_files(str(tmp_path / "credits_large.json"), queue, "files", RUN.now)
    assert queue.runs.read().select("status", "published_count").collect() == [
        ("COMPLETED", 14_000)
    ]


def test_accepts_very_large_item(spark):
    detail_expr = """concat('{"CREDIT_AMOUNT": -1.25, "NOTE": "', repeat('x', 10000 * int(message_seq)), '"}')"""
    context_expr = f"""concat('{{"CREDIT_DETAILS": [', array_join(array_repeat({detail_expr}, 14000), ','), ']}}')"""
    envelope = (
        make_df(spark, "work_items", [work_item(1)])
        .drop("source_context")
        .repartition(64)
    )
    (item,) = triage_items(
        envelope.selectExpr("*", f"{context_expr} AS source_context")
    ).collect()
    assert (item.verdict, item.candidate.detail_count, item.candidate.detail_total) == (
        "ACCEPTED",
        14_000,
        -17_500,
    )


def test_same_filename_in_different_directories_creates_separate_runs(spark, tmp_path):
    for region in ("east", "west"):
        (tmp_path / region).mkdir()
        (tmp_path / region / "credits_1.json").write_text('[{"BAN": "1"}]')
    queue = WorkQueue(spark, str(tmp_path / "queue"), WORK_KEY)
    gather_json_files(f"{tmp_path}/*/credits_1.json", queue, "files", RUN.now)
    keys = sorted(row.idempotency_key for row in queue.readable().collect())
    assert keys == [
        f"{region}/credits_1.json:PENDING_CREDITS:1" for region in ("east", "west")
    ]


def test_rejects_csv_files_with_mismatched_headers(spark, tmp_path):
    header = ",".join(CREDIT_LAYOUT.columns)
    (tmp_path / "a.csv").write_text(f"{header}\n1\n")
    (tmp_path / "b.csv").write_text(f"{header.upper()}\n2\n")
    assert read_candidates_csv(spark, str(tmp_path), CREDIT_LAYOUT).count() == 2
    (tmp_path / "c.csv").write_text(
        header.replace("cg_email,cg_first_nm", "cg_first_nm,cg_email")
    )
    with pytest.raises(ValueError, match="different headers"):
        read_candidates_csv(spark, str(tmp_path), CREDIT_LAYOUT)
