"""Explicit schemas for the input tables and candidate records. No schema inference is used."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from billherald.functions.money import MONEY
from billherald.settings import PENDING_CREDITS, PROMOTION_EXPIRY

Columns = Mapping[str, str]


def to_ddl(columns: Columns) -> str:
    """Format columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def string_record_type(field_names: Iterable[str]) -> str:
    """Return the struct type of a raw file record, with upper-case field names and string values."""
    return f"struct<{to_ddl({name.upper(): 'string' for name in field_names})}>"


TABLES: Mapping[str, Columns] = {
    "promotions": {
        "promotion_id": "bigint",
        "trade_required_ind": "string",
        "sub_type_cd": "string",
        "catalog_promo_id": "string",
    },
    "bill_cycles": {
        "bill_cycle_id": "bigint",
        "market_id": "bigint",
        "bill_close_day": "int",
    },
    "organizations": {
        "fan_id": "string",
        "liability_cd": "string",
        "reporting_acct_nbr": "string",
        "fan_name": "string",
        "entity_type_cd": "string",
        "segment_desc": "string",
        "platform_handler": "string",
    },
    "accounts": {
        "acct_id": "bigint",
        "ban": "string",
        "bill_sys_geo_id": "int",
        "market_id": "bigint",
        "statements": f"array<struct<cycle_date:date,balance_due:{MONEY},current_ind:string>>",
    },
    "subscriptions": {
        "line_id": "bigint",
        "acct_id": "bigint",
        "bill_sys_geo_id": "int",
        "phone_number": "string",
        "curr_fan_id": "string",
        "bill_cycle_id": "bigint",
    },
    "contact_profiles": {
        "ban": "string",
        "account_type": "string",
        "email": "string",
        "first_name": "string",
        "phone": "string",
        "profile_login": "string",
        "responder_ind": "boolean",
    },
    "pending_activity": {
        "line_id": "bigint",
        "bill_sys_geo_id": "int",
        "activity_seq": "int",
        "credit_amount": MONEY,
        "effective_date": "date",
        "added_date": "date",
        "load_ts": "timestamp_ntz",
        "update_ts": "timestamp_ntz",
        "promo_id": "string",
        "credit_count": "int",
    },
    "promo_transactions": {
        "line_id": "bigint",
        "acct_id": "bigint",
        "phone_number": "string",
        "promo_id": "string",
        "promo_seq": "bigint",
        "status_cd": "string",
        "status_reason_cd": "string",
        "status_date": "date",
        "effective_date": "date",
        "credit_start_date": "date",
        "credit_start_seq": "int",
        "next_credit_date": "date",
        "end_date": "date",
        "credit_amount": MONEY,
        "trans_type_cd": "string",
        "trans_sub_type_cd": "string",
        "trans_ts": "timestamp",
        "applied_count": "int",
        "total_count": "int",
        "deleted_ind": "string",
        "update_ts": "timestamp_ntz",
        "load_ts": "timestamp_ntz",
    },
    "candidate_exports": {
        "record_id": "bigint",
        "file_name": "string",
        "raw_text": "string",
    },
    "work_items": {
        "message_seq": "bigint",
        "enqueued_ts": "timestamp",
        "run_id": "string",
        "campaign_id": "string",
        "domain_name": "string",
        "ban": "string",
        "account_id": "string",
        "correlation_id": "string",
        "attempt_count": "int",
        "idempotency_key": "string",
        "source_context": "string",
        "manual_run": "boolean",
    },
    "contact_history": {
        "history_id": "string",
        "ban_hash": "string",
        "campaign_id": "string",
        "channel_type": "string",
        "status": "string",
        "reason_code": "string",
        "transaction_id": "string",
        "contact_ts": "timestamp",
        "created_ts": "timestamp",
    },
    "delivery_attempts": {
        "attempt_id": "bigint",
        "transaction_id": "string",
        "sent_ts": "timestamp",
        "http_status": "int",
        "latency_ms": "int",
        "response_text": "string",
    },
}


@dataclass(frozen=True)
class CandidateLayout:
    """Record layout for an account selected for a campaign: scalar fields followed by an array of line details.

    Files and work items use upper-case field names, and CSV files preserve this field order.
    """

    campaign_id: str
    fields: Columns
    count_field: str
    details_field: str
    detail_fields: Columns
    detail_order: tuple[str, ...]
    optional_detail_fields: Columns = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [*self.fields, self.details_field]

    @property
    def all_detail_fields(self) -> Columns:
        return {**self.detail_fields, **self.optional_detail_fields}


CONTACT_FIELDS: Columns = {
    "cg_email": "string",
    "cg_first_nm": "string",
    "cg_phone_nbr": "string",
    "cg_profile_slid": "string",
    "cg_fn_ind": "boolean",
}

CREDIT_LAYOUT = CandidateLayout(
    campaign_id=PENDING_CREDITS,
    fields={
        "ban": "string",
        "acct_id": "bigint",
        "curr_fan_id": "string",
        "platform_handler": "string",
        "current_credit_count": "bigint",
        "bill_cycle_id": "bigint",
        "bill_close_day": "int",
        **CONTACT_FIELDS,
    },
    count_field="current_credit_count",
    details_field="credit_details",
    detail_fields={
        "promo_id": "string",
        "phone_number": "string",
        "srv_accs_id": "bigint",
        "credit_amount": MONEY,
        "effective_date": "date",
        "added_date": "date",
    },
    detail_order=("phone_number", "promo_id"),
    optional_detail_fields={
        "credit_type": "string",
        "credit_name": "string",
        "posting_date": "string",
    },
)

EXPIRY_LAYOUT = CandidateLayout(
    campaign_id=PROMOTION_EXPIRY,
    fields={
        "ban": "string",
        "acct_id": "bigint",
        "curr_fan_id": "string",
        "bill_sys_geo_id": "int",
        "completed_promo_count": "bigint",
        "bill_cycle_id": "bigint",
        "bill_close_day": "int",
        "current_bill_cycle_date": "date",
        "current_bill_month_year": "string",
        "current_total_balance_due": MONEY,
        **CONTACT_FIELDS,
    },
    count_field="completed_promo_count",
    details_field="promo_details",
    detail_fields={
        "promo_id": "string",
        "promo_seq_nbr": "bigint",
        "phone_number": "string",
        "srv_accs_id": "bigint",
        "promo_sts_cd": "string",
        "promo_sts_rsn_cd": "string",
        "promo_sts_dt": "date",
        "promo_eff_dt": "date",
        "crdt_start_dt": "date",
        "crdt_start_seq_nbr": "int",
        "nxt_crdt_dt": "date",
        "promo_end_dt": "date",
        "credit_amount": MONEY,
        "applications_applied": "int",
        "total_applications": "int",
        "applications_remaining": "int",
        "trans_type_cd": "string",
        "trans_sub_type_cd": "string",
        "trans_tstz": "timestamp",
        "promo_update_date": "timestamp_ntz",
        "promo_load_date": "timestamp_ntz",
    },
    detail_order=("phone_number", "promo_id", "promo_seq_nbr"),
)

LAYOUTS = (CREDIT_LAYOUT, EXPIRY_LAYOUT)
