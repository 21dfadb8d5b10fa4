"""Small input tables of mostly edge cases: nulls, padding, duplicates, ties, boundary values and malformed text.

Values are sampled from small pools to force frequent key collisions. All names, addresses and numbers are
synthetic, and the malformed text is intentionally corrupted.
"""

import csv
import hashlib
import hmac
import io
import json
import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from billherald.queries.example import HASH_KEY
from billherald.sources.schemas import CREDIT_LAYOUT, EXPIRY_LAYOUT

BANS = [f"0{number}" * 3 for number in range(10, 22)]
PROMO_IDS = [
    "T1",
    "T1",
    " t1 ",
    "T2",
    "t2",
    "T3",
    "B1",
    "",
    " ",
    "null",
    " NULL",
    "unknown",
]
AMOUNTS = [
    Decimal(text) for text in ("-25.00", "-10.50", "-0.01", "0.00", "7.25", "-833.33")
]
EMAILS = [
    "ada@example.com",
    " ADA@example.com",
    "zoë@example.org",
    "\U0001f4e8@example.net",
    "no-at-sign",
    " ",
    "",
]
PHONES = [
    "2025550101",
    "202-555-0101",
    "2025550102",
    "2025550103",
    "12",
    "none",
    " ",
    "",
]
NAMES = [
    "Ada",
    "Zoë",
    'Quote "Q", Jr.',
    "back\\slash",
    "�",
    "\U0001f600",
    " ",
    " \t",
    "",
]
CAMPAIGNS = (
    ["PENDING_CREDITS"] * 6 + ["PROMOTION_EXPIRY"] * 4 + ["pending_credits", "OTHER"]
)
NOW = datetime(2026, 9, 5, 8, tzinfo=timezone.utc)


def ban_hash(ban):
    return hmac.new(HASH_KEY, (ban or "").strip().encode(), hashlib.sha256).hexdigest()


class EdgeCaseTables:
    def __init__(self, seed):
        self.random = random.Random(seed)

    def one(self, *values):
        return self.random.choice(values)

    def maybe(self, *values):
        return None if self.random.random() < 0.06 else self.one(*values)

    def many(self, count, row_factory):
        """Generate `count` rows and append about 10% duplicates."""
        rows = [row_factory(number) for number in range(count)]
        return rows + self.random.choices(rows, k=count // 10)

    def ban(self):
        ban = self.one(*BANS)
        return self.maybe(*[ban] * 8, f" {ban}", f"{ban} ", f"{ban}\t", "", " ")

    def day(self):
        return self.maybe(
            *(date(2026, 9, 4) - timedelta(days) for days in (0, 3, 7, 20, 34, 35, 65))
        )

    def load_time(self):
        micros = self.one(0, 0, 0, 1, -1, 3_600_000_000)
        return self.maybe(
            datetime(2026, 9, 4)
            + timedelta(self.one(0, 0, 0, 0, 1, -10, -34), microseconds=micros)
        )

    def instant(self):
        """Return a timestamp on, or one microsecond from, the window boundaries of other generated timestamps."""
        days = self.one(0, 7, 14, 30, 31, 60, 61, 90, 121)
        hours = self.one(0, 0, 0, 1)
        return NOW - timedelta(days, hours=hours, microseconds=self.one(0, 0, 0, 1, -1))

    def promotion(self, number):
        catalog_id = ["T1", " t2", "T3", "T3", "", "NULL", None, "B1", "B1"][number]
        flags = {7: ("Y", "B"), 8: ("y", "T")}.get(number, ("Y", "T"))
        return dict(
            promotion_id=number,
            trade_required_ind=flags[0],
            sub_type_cd=flags[1],
            catalog_promo_id=catalog_id,
        )

    def bill_cycle(self, number):
        return dict(
            bill_cycle_id=number % 2,
            market_id=number % 3,
            bill_close_day=self.maybe(0, 4, 5, 15, 31),
        )

    def organization(self, number):
        return dict(
            fan_id=["7", "007", " 8 ", "0", "n/a", "9" * 40, "11", "12"][number % 8],
            liability_cd=self.maybe(*["CRU"] * 8, "cru"),
            reporting_acct_nbr=self.maybe("R", ""),
            fan_name=self.maybe("Shop", ""),
            entity_type_cd=self.maybe("SBA", "SBA", "ENT"),
            segment_desc=self.maybe("MID-MARKET SMALL", "OTHER"),
            platform_handler=self.maybe("self", "partner", ""),
        )

    def statement(self):
        balance = self.maybe(
            *map(Decimal, ("100.00", "120.00", "119.99", "310.50", "-5.00"))
        )
        return self.maybe(
            dict(
                cycle_date=self.day(),
                balance_due=balance,
                current_ind=self.maybe("Y", "Y", "N", "y"),
            )
        )

    def account(self, number):
        ban = BANS[number % len(BANS)]
        return dict(
            acct_id=number % 14,
            ban={3: None, 4: None, 5: ""}.get(
                number, self.one(ban, ban, ban, f"{ban} ")
            ),
            bill_sys_geo_id=self.maybe(*[2] * 9, 1),
            market_id=self.maybe(0, 1, 2),
            statements=self.maybe(
                [self.statement() for _ in range(self.one(0, 2, 4, 5))]
            ),
        )

    def subscription(self, number):
        return dict(
            line_id=number % 30,
            acct_id=self.maybe(*[number % 30 % 14] * 9, 3),
            bill_sys_geo_id=self.maybe(*[2] * 9, 1),
            phone_number=self.maybe(*PHONES),
            curr_fan_id=self.maybe(
                "0007",
                "7",
                " 08",
                "8",
                "000",
                "0" + "9" * 40,
                "11",
                "12",
                "7.0",
                "",
                "n/a",
            ),
            bill_cycle_id=self.maybe(0, 1),
        )

    def profile(self, number):
        return dict(
            ban=self.ban(),
            account_type=self.maybe(*["WIRELESS"] * 8, "wireless"),
            email=self.maybe(*EMAILS, *(f"person{number}@example.com",) * 8),
            first_name=self.maybe(*NAMES),
            phone=self.maybe(*PHONES, *(f"30355501{number:02d}",) * 8),
            profile_login=self.one(None, None, None, "", " ", "login@example.com\n"),
            responder_ind=self.one(None, True, False),
        )

    def activity(self, number):
        return dict(
            line_id=self.maybe(*range(32)),
            bill_sys_geo_id=self.maybe(*[2] * 9, 1),
            activity_seq=self.maybe(1, 2),
            credit_amount=self.maybe(*AMOUNTS),
            effective_date=self.maybe(date.max, date(2026, 9, 9)),
            added_date=self.maybe(
                date(2026, 9, 2), date(2026, 9, 2), date(2026, 9, 1), date(2026, 9, 3)
            ),
            load_ts=self.load_time(),
            update_ts=self.load_time(),
            promo_id=self.maybe(*PROMO_IDS),
            credit_count=self.maybe(1, 1, 1, 1, 2),
        )

    def transaction(self, number):
        line_id = self.one(*range(31))
        return dict(
            line_id=self.maybe(line_id),
            acct_id=self.maybe(*[line_id % 14] * 9, 3),
            phone_number=self.maybe(*PHONES),
            promo_id=self.maybe(*PROMO_IDS),
            promo_seq=self.maybe(1, 1, 1, 2),
            status_cd=self.maybe(*["F"] * 9, " f ", "A", "A", "a", " e", "S"),
            status_reason_cd=self.maybe("PAID", "LEFT"),
            status_date=self.day(),
            effective_date=self.day(),
            credit_start_date=self.day(),
            credit_start_seq=self.maybe(*[1] * 9, 2),
            next_credit_date=self.maybe(date(2026, 11, 30), date(2026, 9, 15)),
            end_date=self.maybe(date.max),
            credit_amount=self.maybe(*AMOUNTS),
            trans_type_cd=self.maybe("CR"),
            trans_sub_type_cd=self.one(None, "X"),
            trans_ts=self.maybe(NOW, NOW, self.instant()),
            applied_count=self.maybe(*[24] * 7, 23, 21, 20, 1, 0),
            total_count=self.maybe(*[24] * 9, 0),
            deleted_ind=self.one(*[None, "N"] * 4, "Y", " y"),
            update_ts=self.load_time(),
            load_ts=self.load_time(),
        )

    def amount(self):
        valid_amount = self.maybe(-25, -10.5, 0, 7.25, 12345678.9, "-833.33", "12", "")
        return (
            valid_amount
            if self.random.random() < 0.97
            else self.one("n/a", "1,5", " 5", "+5", "1e2x", True)
        )

    def detail(self):
        fields = dict(
            PROMO_ID=self.maybe("T1", 77, ""),
            PHONE_NUMBER=self.maybe(2025550101, *PHONES),
            SRV_ACCS_ID=self.maybe(5, "6", "", "x"),
            CREDIT_AMOUNT=self.amount(),
            EFFECTIVE_DATE=self.maybe("9999-12-31", "2026-02-30", ""),
            PROMO_EFF_DT=self.maybe("2024-02-29", "soon"),
            CREDIT_TYPE=self.maybe("", "Switch"),
            CREDIT_NAME=self.maybe("", "Crédit"),
            POSTING_DATE=self.maybe("", "", "03-2027"),
            credit_amount="ignored, being in other case",
        )
        return {
            name: value for name, value in fields.items() if self.random.random() < 0.9
        }

    def candidate(self, layout):
        details = [self.detail() for _ in range(self.one(0, 1, 1, 2, 3, 5))]
        if layout is EXPIRY_LAYOUT:
            details = [
                {
                    **detail,
                    "TRANS_TSTZ": self.maybe("2026-07-01 23:05:00.120 -0400", ""),
                }
                for detail in details
            ]
        fields = dict(
            ban=self.ban(),
            acct_id=self.maybe(5, "6"),
            curr_fan_id=self.maybe("007", ""),
            platform_handler=self.maybe("self", ""),
            bill_close_day=self.maybe(0, 4, 5, "6", 14, 15, "31", "", "soon"),
            completed_promo_count=self.maybe(*[1, "2", ""] * 9, "many"),
            current_bill_cycle_date=self.maybe(
                *["2026-12-31", "2026-01-31", ""] * 9, "2026-02-30", "07/01/2026"
            ),
            current_total_balance_due=self.maybe(*[200, 125.5, "99.99", ""] * 9, "$5"),
            cg_email=self.maybe(*EMAILS),
            cg_first_nm=self.maybe(*NAMES),
            cg_phone_nbr=self.maybe(*PHONES),
            cg_profile_slid=self.one(None, None, "", " ", "login@example.com"),
            cg_fn_ind=self.maybe(True, False, "false", "no"),
        )
        fields[layout.details_field] = self.one(
            *[details] * 30, None, "", {}, 5, [1], [None], [[]]
        )
        return {
            name.upper(): fields.get(name)
            for name in layout.columns
            if self.random.random() < 0.97
        }

    def csv_line(self, layout):
        candidate = self.candidate(layout)
        *scalars, details = (candidate.get(name.upper()) for name in layout.columns)
        details_json = (
            ""
            if details is None
            else json.dumps(details, ensure_ascii=self.one(True, False))
        )
        details_json = self.one(
            *[details_json] * 8, details_json.replace('"', '""'), details_json[:-2]
        )
        cells = [
            json.dumps(cell) if isinstance(cell, bool) else cell
            for cell in [*scalars, details_json]
        ]
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(
            cells[: self.one(*[len(cells)] * 9, len(cells) - 3)]
        )
        return buffer.getvalue()

    def exports(self):
        records = []
        for prefix, layout in (("credits", CREDIT_LAYOUT), ("expiry", EXPIRY_LAYOUT)):
            for name, size in (("long", 60), ("short", 3)):
                header = self.one(str.upper, str.lower, str.title)(
                    ",".join(layout.columns)
                )
                lines = [
                    header,
                    "",
                    *self.many(size, lambda _, layout=layout: self.csv_line(layout)),
                ]
                records += [(f"{prefix}_{name}.csv", line) for line in lines]
            valid_json = json.dumps(
                [self.candidate(layout) for _ in range(25)], indent=self.one(None, 1)
            )
            payloads = [
                valid_json,
                valid_json[:-1],
                valid_json + "]",
                "[]",
                "{}",
                '[{"BAN": "1"}, 2]',
                "[{}]",
                "",
            ]
            records += [
                (f"{prefix}_{number}.json", text)
                for number, text in enumerate(payloads)
            ]
        return [
            dict(record_id=number, file_name=name, raw_text=text)
            for number, (name, text) in enumerate(records)
        ]

    def work_item(self, number):
        run_id = f"run-{self.one(*range(12))}"
        campaign = self.one(*CAMPAIGNS)
        ban = self.ban()
        candidate = self.candidate(
            EXPIRY_LAYOUT if campaign == "PROMOTION_EXPIRY" else CREDIT_LAYOUT
        )
        if campaign == "PROMOTION_EXPIRY":
            candidate["CURRENT_PROMO_COUNT"] = self.one(None, "", 0, 3, "4")
        payload = json.dumps(candidate, ensure_ascii=self.one(True, False))
        return dict(
            message_seq=number * 3,
            enqueued_ts=self.instant(),
            run_id=run_id,
            campaign_id=campaign,
            domain_name=self.one(*["BILLING"] * 8, "billing", "PAYMENTS"),
            ban=ban,
            account_id=self.maybe("", "5"),
            correlation_id=self.maybe(f"c{number}"),
            attempt_count=self.maybe(0, 2),
            idempotency_key=f"{run_id}:{campaign}:{ban or self.one('', '5')}",
            source_context=self.one(
                *[payload] * 50,
                None,
                "",
                "[]",
                "{}",
                "null",
                payload[:-1],
                payload + "}",
                f"{payload},{payload}",
            ),
            manual_run=self.maybe(*[False] * 12, True),
        )

    def transaction_id(self, item):
        return item["idempotency_key"] + self.one(*["-email", "-sms"] * 12, "", "-fax")

    def contact(self, number, item):
        return dict(
            history_id=f"{self.one('a', 'B', 'é')}{number}",
            ban_hash=ban_hash(self.one(*[item["ban"]] * 9, "other")),
            campaign_id=item["campaign_id"],
            channel_type=self.one(*["EMAIL", "SMS"] * 4, "email", "SMS ", "VOICE"),
            status=self.one(
                *["CONTACTED"] * 4,
                "CONTACTED ",
                "Contacted",
                "SUPPRESSED",
                "EXCLUDED",
                "failed",
                "NEW",
            ),
            reason_code=self.one(None, "", "HOLD", "BOUNCE"),
            transaction_id=self.maybe(*[self.transaction_id(item)] * 12, "by-hand", ""),
            contact_ts=self.instant(),
            created_ts=self.instant(),
        )

    def attempt(self, number, item):
        delay_micros = self.one(0, 0, 1, -1, 60_000_000, 3_600_000_000, 3_600_000_001)
        return dict(
            attempt_id=number,
            transaction_id=self.one(
                *[self.transaction_id(item)] * 60,
                "bare",
                "-sms",
                "-email",
                "other:run-sms",
            ),
            sent_ts=item["enqueued_ts"] + timedelta(microseconds=delay_micros),
            http_status=self.one(
                None, 199, 200, 299, 300, 399, 400, 429, 429, 499, 500, 503, 503
            ),
            latency_ms=self.maybe(5, 80, 29_999, 30_000, number),
            response_text=self.maybe("{}"),
        )

    def build(self):
        """Return the rows for every input table, keyed by table name."""
        items = [self.work_item(number) for number in range(400)]
        attempted_items = self.random.choices(
            items, [self.one(0, 1, 1, 6) for _ in items], k=2400
        )
        return dict(
            promotions=self.many(9, self.promotion),
            bill_cycles=self.many(7, self.bill_cycle),
            organizations=self.many(12, self.organization),
            accounts=self.many(18, self.account),
            subscriptions=self.many(45, self.subscription),
            contact_profiles=self.many(30, self.profile),
            pending_activity=self.many(400, self.activity),
            promo_transactions=self.many(1500, self.transaction),
            candidate_exports=self.exports(),
            work_items=items,
            contact_history=[
                self.contact(number, self.one(*items[:60])) for number in range(150)
            ],
            delivery_attempts=[
                self.attempt(number, item)
                for number, item in enumerate(attempted_items)
            ],
        )
