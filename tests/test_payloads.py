"""Tests for message content and payload structure."""

import json
from collections import defaultdict
from dataclasses import replace
from decimal import Decimal

import pytest

from billherald.operators.work import filter_accepted, triage_items
from billherald.plans.campaigns import CREDIT_CAMPAIGN, EXPIRY_CAMPAIGN
from billherald.queries import messages as queries
from billherald.queries.statements import statement
from billherald.settings import apply_overrides
from tests.builders import work_item
from tests.support import connect_duckdb, make_df, collect_records

DECEMBER_15 = 197


def collect_payloads(spark, campaign, day=0, **candidate):
    item = work_item(
        1, "90001234", day, campaign.campaign_id, CG_FIRST_NM='Zoë "Z"', **candidate
    )
    messages = campaign.messages(
        filter_accepted(triage_items(make_df(spark, "work_items", [item])))
    )
    return {
        row.moc: json.loads(row.payload)
        for row in messages.select("moc", "payload").collect()
    }


def extract_attributes(payload):
    event = payload["event"]
    return {
        entry["name"]: entry["value"]
        for entry in event.get("attribData") or event["recipientData"][0]["attribData"]
    }


def to_name_value_pairs(**values):
    return [{"name": name, "value": value} for name, value in values.items()]


def make_email_block(subject):
    recipient = {"name": 'Zoë "Z"', "address": "ada@example.com"}
    sender = {"name": "Billing", "address": "billing@example.com"}
    return {
        "subject": subject,
        "address": {
            "to": [recipient],
            "cc": [],
            "bcc": [],
            "from": sender,
            "replyTo": {"address": ""},
        },
    }


def test_credit_payloads_match_expected_json(spark):
    details = [{"PHONE_NUMBER": 2025550199, "CREDIT_AMOUNT": "-25.5"}]
    payloads = collect_payloads(
        spark, CREDIT_CAMPAIGN, BILL_CLOSE_DAY=1, CREDIT_DETAILS=details
    )
    credit = dict(
        creditType="Trade In",
        creditName="Trade In",
        creditAmount=-25.5,
        lineLast4="0199",
        postingDate="06-2026",
    )
    customer = dict(
        customerFirstName='Zoë "Z"',
        customerPlatform="portal",
        onlineRegistered="N",
        banLast4="1234",
    )
    channel_fields = {
        "email": (
            {"scenarioName": ""},
            {"emaildata": make_email_block("Your promotional credit update")},
        ),
        "sms": (
            {},
            {
                "smsData": {
                    "details": {
                        "contactData": {"phoneNumber": {"number": "2025550101"}}
                    }
                }
            },
        ),
    }
    for moc, (header_extras, channel_data) in channel_fields.items():
        header = dict(
            source="billing",
            templateId="credit",
            transactionId=f"run-1:PENDING_CREDITS:90001234-{moc}",
            mechid="",
        )
        recipient = {
            "header": header | header_extras,
            "notificationOption": [{"moc": moc}],
            **channel_data,
        }
        attributes = to_name_value_pairs(
            **customer, credits=[{"sequence": 1, **credit}]
        )
        assert payloads[moc] == {
            "event": {"recipientData": [recipient], "attribData": attributes}
        }


def test_expiry_payloads_match_expected_json(spark):
    details = [
        {"PHONE_NUMBER": "12", "CREDIT_AMOUNT": amount}
        for amount in (-25, -10, -5, -15)
    ]
    bill = dict(
        CURRENT_BILL_CYCLE_DATE="2026-12-31",
        CURRENT_TOTAL_BALANCE_DUE=200,
        COMPLETED_PROMO_COUNT="4",
    )
    payloads = collect_payloads(
        spark,
        EXPIRY_CAMPAIGN,
        PROMO_DETAILS=details,
        PLATFORM_HANDLER="ignored",
        **bill,
    )
    displayed_promos = [
        dict(
            sequence=number,
            promoType="Trade-In",
            promoName="Trade-In",
            promoAmount=amount,
            lineLast4="12",
        )
        for number, amount in enumerate((-25, -10, -5), 1)
    ]
    attributes = [
        *to_name_value_pairs(
            customerFirstName='Zoë "Z"',
            customerPlatform="",
            onlineRegistered="N",
            banLast4="1234",
        ),
        *to_name_value_pairs(
            currBillDate="12-2026",
            nextBillDate="01-2027",
            currentBillTotal=200,
            estimatedNextBillTotal=255,
        ),
        *to_name_value_pairs(
            totalExpiringPromos=4, totalExpiringAmount=-55, promoList=displayed_promos
        ),
    ]

    def make_recipient(moc, template):
        ids = dict(
            templateId=template, transactionId=f"run-1:PROMOTION_EXPIRY:90001234-{moc}"
        )
        return {
            "header": dict(source="billing", scenarioName="PromotionExpiry", **ids),
            "notificationOption": [{"moc": moc}],
        }

    email_recipient = {
        **make_recipient("email", "expiry"),
        "emaildata": make_email_block("Your promotion is expiring"),
    }
    assert payloads["email"] == {
        "event": {"recipientData": [email_recipient], "attribData": attributes}
    }
    request_id = payloads["sms"]["event"]["recipientData"][0]["smsData"]["details"][
        "contactData"
    ]["requestId"]
    assert request_id.removeprefix("run-1:PROMOTION_EXPIRY:90001234-sms-req-") not in (
        "",
        request_id,
    )
    contact = {
        "phoneNumber": {"number": "2025550101"},
        "sysId": "billing",
        "requestId": request_id,
    }
    sms_recipient = {
        **make_recipient("sms", "expiry_sms"),
        "smsData": {"details": {"contactData": contact}},
        "attribData": attributes,
    }
    assert payloads["sms"] == {"event": {"recipientData": [sms_recipient]}}


@pytest.mark.parametrize(
    ("close_day", "month"),
    [(15, "12-2026"), ("14", "01-2027"), (None, "01-2027"), ("x", "01-2027")],
)
def test_credit_posts_next_month_after_bill_close_day(spark, close_day, month):
    payloads = collect_payloads(
        spark,
        CREDIT_CAMPAIGN,
        DECEMBER_15,
        BILL_CLOSE_DAY=close_day,
        CREDIT_DETAILS=[{}],
    )
    assert extract_attributes(payloads["sms"])["credits"][0]["postingDate"] == month


def test_message_text_and_ids_are_configurable(spark):
    overrides = {
        "subject": "News",
        "source": "shop",
        "email_template": "t9",
        "default_platform": "app",
        "sender_name": "Us",
    }
    campaign = replace(
        CREDIT_CAMPAIGN,
        settings=apply_overrides(CREDIT_CAMPAIGN.settings, {"message": overrides}),
    )
    payload_json = json.dumps(collect_payloads(spark, campaign)["email"])
    assert all(f'"{value}"' in payload_json for value in overrides.values())


def run_reference_sql(data_dir, name):
    """Run a reference SQL statement and return its rows grouped by ``message_seq``."""
    grouped = defaultdict(list)
    for row in (
        connect_duckdb(data_dir)
        .sql(statement(name))
        .order("ALL")
        .to_arrow_table()
        .to_pylist()
    ):
        grouped[row.pop("message_seq")].append(row)
    return grouped


@pytest.mark.parametrize("tables", ["odd", "sample"])
@pytest.mark.parametrize(
    ("kind", "campaign_id"),
    [("credit", "PENDING_CREDITS"), ("expiry", "PROMOTION_EXPIRY")],
)
def test_payload_values_match_reference_sql(
    spark, odd_dir, data_root, tables, kind, campaign_id
):
    data_dir = odd_dir if tables == "odd" else f"{data_root}/sf0.01"
    rows_by_id = {
        row["transaction_id"]: row
        for row in collect_records(
            getattr(queries, f"{kind}_payloads")(spark, data_dir)
        )
    }
    lines = run_reference_sql(data_dir, f"{kind}_message_lines")
    impacts = run_reference_sql(data_dir, "expiry_bill_impact")
    impact_columns = (
        "curr_bill_month",
        "next_bill_month",
        "current_total",
        "estimated_next_total",
        "promo_count",
        "expiring_total",
    )
    for seq, messages in run_reference_sql(data_dir, "fan_out_channels").items():
        for message in (msg for msg in messages if msg["campaign_id"] == campaign_id):
            row = rows_by_id.pop(message["transaction_id"])
            payload = json.loads(row["payload"], parse_float=Decimal)
            name, platform, registered, last4, *bill, displayed_lines = (
                extract_attributes(payload).values()
            )
            assert (name, registered, last4) == (
                message["first_name"],
                "NY"[message["online_registered"]],
                message["ban_last4"],
            )
            assert bill == [
                impact[column] for impact in impacts[seq] for column in impact_columns
            ]
            assert [list(entry.values()) for entry in displayed_lines] == [
                list(line.values()) for line in lines[seq]
            ]
            assert row["address"] == message["address"]
            assert (row.get("platform", ""), row["shown_count"]) == (
                platform,
                len(displayed_lines),
            )
    assert not rows_by_id
