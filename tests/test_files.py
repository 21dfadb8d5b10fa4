"""Tests for reading and writing candidate files. The data is synthetic, and some lines are deliberately malformed."""

import json
from datetime import date
from pathlib import Path

import pytest

from billherald.plans.audiences import export_audience
from billherald.plans.campaigns import STANDARD_CAMPAIGNS
from billherald.queries.example import RUN
from billherald.sources.exports import read_candidates_csv, read_candidates_json
from billherald.sources.schemas import CREDIT_LAYOUT
from billherald.sources.warehouse import Warehouse
from tests.support import assert_same_rows, collect_records

HEADER = ",".join(CREDIT_LAYOUT.columns).title()


def make_csv_line(ban, details='"[{""CREDIT_AMOUNT"": -25}]"', name="Ada"):
    return f"{ban},1,007,,1,1,15,ada@example.com,{name},,,false,{details}"


def write_csv_file(tmp_path, *lines, header=HEADER):
    path = tmp_path / "export.csv"
    path.write_text("\r\n".join([header, *lines]), encoding="utf-8-sig", newline="")
    return str(path)


def read_output_bans(tmp_path):
    lines = [
        line
        for part in (tmp_path / "out/payloads").glob("part-*")
        for line in part.read_text().splitlines()
    ]
    txn_ids = (
        json.loads(line)["event"]["recipientData"][0]["header"]["transactionId"]
        for line in lines
    )
    return sorted(
        txn_id.removeprefix("manual:PENDING_CREDITS:").removesuffix("-email")
        for txn_id in txn_ids
    )


@pytest.mark.parametrize(
    "campaign", STANDARD_CAMPAIGNS, ids=lambda campaign: campaign.campaign_id
)
def test_exported_audience_is_sorted_and_round_trips(
    spark, data_root, folder, campaign
):
    layout = campaign.layout
    exported_df = export_audience(
        campaign.candidates(Warehouse(spark, f"{data_root}/sf0.01"), RUN), folder
    )
    first_part = min(Path(folder, "csv").glob("part-*"))
    assert first_part.read_text().splitlines()[0] == ",".join(layout.columns).upper()
    valid_df = read_candidates_csv(spark, f"{folder}/csv", layout).filter(
        "problem IS NULL"
    )
    ordered_df = valid_df.orderBy("file_name", "record_id")
    rows = collect_records(ordered_df.select(*layout.columns).to(exported_df.schema))
    assert [row["ban"] or "" for row in rows] == sorted(
        row["ban"] or "" for row in rows
    )
    # CSV does not distinguish empty strings from nulls.
    assert_same_rows(rows, collect_records(exported_df.replace("", None)))


def test_multiline_csv_reads_quoted_line_breaks(spark, tmp_path):
    path = write_csv_file(
        tmp_path, make_csv_line("1", '"[\n  {""CREDIT_AMOUNT"": -25}\n]"', '" A,\\da"')
    )
    (candidate,) = collect_records(
        read_candidates_csv(spark, path, CREDIT_LAYOUT, multiline=True)
    )
    assert (
        candidate["cg_first_nm"],
        candidate["credit_details"][0]["credit_amount"],
    ) == (" A,\\da", -25)


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    path = write_csv_file(
        tmp_path, "ada@example.com,red,007", header="Cg_Email,COLOUR,ban"
    )
    candidate = read_candidates_csv(spark, path, CREDIT_LAYOUT).first()
    assert (candidate.ban, candidate.cg_email, candidate.credit_details) == (
        "007",
        "ada@example.com",
        [],
    )
    with pytest.raises(ValueError, match="header"):
        read_candidates_csv(
            spark,
            write_csv_file(tmp_path, header="1001,ada@example.com"),
            CREDIT_LAYOUT,
        )


def test_json_candidates_are_cast_to_schema_and_truncated_file_is_flagged(
    spark, tmp_path
):
    text = json.dumps(
        [
            {
                "BAN": "007",
                "ACCT_ID": "5",
                "NOTE": 1,
                "CREDIT_DETAILS": [{"PHONE_NUMBER": 2025550101}],
            }
        ],
        indent=1,
    )
    (tmp_path / "whole.json").write_text(text)
    (tmp_path / "cut.json").write_text(text[:-5])
    truncated, valid = collect_records(
        read_candidates_json(spark, str(tmp_path), CREDIT_LAYOUT).orderBy("file_name")
    )
    assert (truncated["problem"], valid["problem"], valid["ban"], valid["acct_id"]) == (
        "NOT_A_RECORD",
        None,
        "007",
        5,
    )
    assert valid["credit_details"][0]["phone_number"] == "2025550101"
