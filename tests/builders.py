"""Row builders for scenario tests. All people, addresses and keys are fictitious."""

import json
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from billherald.sources.schemas import TABLES
from tests.odd_tables import ban_hash

START = datetime(2026, 6, 1, 8, tzinfo=timezone.utc)


def work_item(
    seq, ban="1001", day=0, campaign="PENDING_CREDITS", run=None, **candidate
):
    """Build a work item with a default email and phone number, which ``candidate`` fields can override."""
    run = run or f"run-{seq}"
    fields = {
        "BAN": ban,
        "CG_EMAIL": "ada@example.com",
        "CG_PHONE_NBR": "2025550101",
        **candidate,
    }
    return dict(
        message_seq=seq,
        enqueued_ts=START + timedelta(day),
        run_id=run,
        campaign_id=campaign,
        domain_name="BILLING",
        ban=ban,
        idempotency_key=f"{run}:{campaign}:{ban}",
        source_context=json.dumps(fields),
    )


def contact(history_id, ban="1001", at=START, **overrides):
    row = dict(
        history_id=history_id,
        ban_hash=ban_hash(ban),
        campaign_id="PENDING_CREDITS",
        channel_type="EMAIL",
    )
    return {
        **row,
        "status": "CONTACTED",
        "contact_ts": at,
        "created_ts": at,
        **overrides,
    }


def build_single_account_tables(lines=1, profiles=1):
    """Build tables for a single account with a first credit and a completed promotion on each line."""
    line_ids, credit = range(lines), Decimal("-10.00")
    statement = dict(
        cycle_date=date(2026, 8, 20), balance_due=Decimal("200.00"), current_ind="Y"
    )
    first_credit = dict(
        bill_sys_geo_id=2,
        added_date=date(2026, 9, 2),
        credit_count=1,
        credit_amount=credit,
    )
    last_credit = dict(
        status_cd="F",
        applied_count=24,
        total_count=24,
        credit_start_seq=1,
        credit_amount=credit,
    )
    subscription = dict(
        acct_id=1, bill_sys_geo_id=2, curr_fan_id="007", bill_cycle_id=1
    )
    return {name: [] for name in TABLES} | dict(
        promotions=[
            dict(
                promotion_id=1,
                trade_required_ind="Y",
                sub_type_cd="T",
                catalog_promo_id="T1",
            )
        ],
        bill_cycles=[dict(bill_cycle_id=1, market_id=1, bill_close_day=20)],
        organizations=[
            dict(
                fan_id="7",
                liability_cd="CRU",
                reporting_acct_nbr="R",
                fan_name="Shop",
                entity_type_cd="SBA",
            )
        ],
        accounts=[
            dict(
                acct_id=1,
                ban="1001",
                bill_sys_geo_id=2,
                market_id=1,
                statements=[statement],
            )
        ],
        subscriptions=[
            dict(line_id=n, phone_number=f"202555{n:04d}", **subscription)
            for n in line_ids
        ],
        contact_profiles=[
            dict(ban="1001", account_type="WIRELESS", email="ada@example.com")
        ]
        * profiles,
        pending_activity=[
            dict(line_id=n, promo_id="T1", **first_credit) for n in line_ids
        ],
        promo_transactions=[
            dict(
                line_id=n,
                acct_id=1,
                promo_id="T1",
                load_ts=datetime(2026, 9, 4),
                **last_credit,
            )
            for n in line_ids
        ],
    )
