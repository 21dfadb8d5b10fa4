"""Tests for model quality on holdout data and for data leakage from the holdout set."""

import json
import math
import random
from bisect import bisect_left, bisect_right
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from statistics import fmean

import pytest
from pyspark.sql.functions import col, expr, lit

from billherald.models import next_bill, rejection, unusual_bills
from billherald.operators.bills import account_bills
from billherald.queries import estimates
from billherald.queries.statements import statement
from billherald.sources.warehouse import Warehouse
from tests.builders import START
from tests.support import connect_duckdb, make_df


def read_quality_metrics(model_dir):
    return json.loads(next(Path(model_dir, "quality").glob("part-*")).read_text())


def area_under_roc(rows):
    delivered_scores = sorted(
        row.rejection_probability for row in rows if not row.rejected
    )
    rejected_scores = (row.rejection_probability for row in rows if row.rejected)
    return fmean(
        (bisect_left(delivered_scores, score) + bisect_right(delivered_scores, score))
        / 2
        / len(delivered_scores)
        for score in rejected_scores
    )


def test_next_bill_model_beats_previous_balance_baseline(spark, data_root, folder):
    warehouse = Warehouse(spark, f"{data_root}/sf0.01")
    bills = account_bills(warehouse.table("accounts"), 2)
    rows = next_bill.train_and_evaluate(
        bills, warehouse.table("promo_transactions"), folder
    ).collect()
    model_mae = fmean(
        abs(float(row.actual_balance) - row.predicted_balance) for row in rows
    )
    baseline_mae = fmean(abs(row.actual_balance - row.previous_balance) for row in rows)
    assert len(rows) > 1000 and model_mae <= 0.8 * baseline_mae
    assert list(read_quality_metrics(folder).values()) == pytest.approx(
        [len(rows), model_mae, baseline_mae]
    )


def test_holdout_bills_and_future_loads_do_not_leak_into_predictions(
    spark, odd_dir, folder
):
    rows = sorted(estimates.next_bill_model(spark, odd_dir).collect())
    latest_bills = (
        connect_duckdb(odd_dir)
        .sql(statement("bill_pairs"))
        .aggregate("acct_id, max(cycle_date), max_by(increase, cycle_date)")
    )
    assert [
        (*row[:2], row.actual_balance - row.previous_balance) for row in rows
    ] == sorted(latest_bills.fetchall())
    assert all(math.isfinite(row.predicted_balance) for row in rows)

    accounts, transactions = map(
        Warehouse(spark, odd_dir).table, ("accounts", "promo_transactions")
    )
    altered_bills = account_bills(accounts, 2).withColumn(
        "balance", expr("IF(newest, balance + 999, balance)")
    )
    prior_transactions = transactions.filter(
        col("load_ts") < max(row.cycle_date for row in rows)
    )
    retrained_rows = sorted(
        next_bill.train_and_evaluate(
            altered_bills, prior_transactions, folder
        ).collect()
    )
    assert [row.predicted_balance for row in retrained_rows] == [
        row.predicted_balance for row in rows
    ]


def test_rejection_model_ignores_holdout_labels_and_scores_unseen_domains(
    spark, folder
):
    # Synthetic addresses.
    train_labels = {
        "a@good.example": "DELIVERED",
        "a@gone.example": "REJECTED",
        "no-at-sign": "REJECTED",
    }
    holdout_addresses = [*train_labels, "a@new.example"]

    def train_and_score(run_name, holdout_labels):
        rows = [
            dict(address=a, result=r, enqueued_ts=START - timedelta(1))
            for a, r in train_labels.items()
        ] * 30
        rows += [
            dict(transaction_id=a, address=a, result=r, enqueued_ts=START)
            for a, r in zip(holdout_addresses, holdout_labels)
        ]
        results = make_df(
            spark,
            "transaction_id string, address string, result string, enqueued_ts timestamp",
            rows,
        )
        emails = results.withColumn("moc", lit("email"))
        scored = rejection.train_and_evaluate(
            emails, START, f"{folder}/{run_name}"
        ).collect()
        assert read_quality_metrics(f"{folder}/{run_name}")[
            "area_under_roc"
        ] == pytest.approx(area_under_roc(scored))
        return {row.transaction_id: row.rejection_probability for row in scored}

    scores = train_and_score(
        "first", ["DELIVERED", "REJECTED", "REJECTED", "DELIVERED"]
    )
    assert train_and_score(
        "second", ["REJECTED", "DELIVERED", "DELIVERED", "DELIVERED"]
    ) == pytest.approx(scores)
    assert scores["a@good.example"] < scores["a@new.example"] < scores["a@gone.example"]


def test_models_fall_back_to_priors_without_training_data(spark, folder):
    statements = [
        dict(cycle_date=date(2026, month, 1), balance_due=Decimal(10 * month))
        for month in (1, 2)
    ]
    bills = account_bills(
        make_df(
            spark,
            "accounts",
            [dict(acct_id=1, bill_sys_geo_id=2, statements=statements)],
        ),
        2,
    )
    predictions = next_bill.train_and_evaluate(
        bills, make_df(spark, "promo_transactions", []), folder
    )
    assert predictions.first().predicted_balance == 10
    features_df = rejection.with_address_features(
        make_df(
            spark, "moc string, address string, rejected boolean", [dict(address="1")]
        )
    )
    assert rejection.score(
        rejection.fit(features_df.limit(0)), features_df
    ).first().rejection_probability == pytest.approx(0.5)


def test_flags_injected_charges_as_unusual_but_not_expired_promotions(spark):
    rng = random.Random(4)
    accounts = []
    transactions = []
    for acct_id in range(600):
        base_balance = rng.uniform(80, 400)
        balances = [base_balance * rng.gauss(1, 0.02) for _ in range(6)]
        # Accounts 0 to 29 get an unexplained charge, 30 to 59 lose a credit, and 60 to 89 have a charge on an old bill.
        balances[5 if acct_id < 60 else 1] += 90 * (acct_id < 90)
        if 30 <= acct_id < 60:
            expired_promo = dict(
                status_cd="F",
                status_date=date(2026, 5, 20),
                load_ts=datetime(2026, 7, 1),
            )
            transactions += [
                dict(acct_id=acct_id, credit_amount=Decimal(-90), **expired_promo)
            ] * 2
        statements = [
            dict(
                cycle_date=date(2026, month, 5),
                balance_due=Decimal(f"{balance:.2f}"),
                current_ind="NY"[month == 6],
            )
            for month, balance in enumerate(balances, 1)
        ]
        accounts.append(dict(acct_id=acct_id, bill_sys_geo_id=2, statements=statements))
    bills = account_bills(make_df(spark, "accounts", accounts), 2)
    scores = unusual_bills.score_current_bills(
        bills, make_df(spark, "promo_transactions", transactions)
    ).collect()
    flagged_ids = {row.acct_id for row in scores if row.unusual}
    assert (
        len(scores) == 600 and flagged_ids >= set(range(30)) and len(flagged_ids) <= 33
    )


def test_scoring_uses_full_bill_history_and_leaves_first_bill_unscored(spark):
    def make_account(acct_id, balances):
        statements = [
            dict(
                cycle_date=date(2024, 1, 1) + timedelta(30 * month),
                balance_due=Decimal(balance),
                current_ind="N",
            )
            for month, balance in enumerate(balances)
        ]
        statements[-1]["current_ind"] = "Y"
        return dict(acct_id=acct_id, bill_sys_geo_id=2, statements=statements)

    bills = account_bills(
        make_df(
            spark,
            "accounts",
            [make_account(1, [100] * 7 + [200] * 7), make_account(2, [50])],
        ),
        2,
    )
    old, new = sorted(
        unusual_bills.score_current_bills(
            bills, make_df(spark, "promo_transactions", [])
        ).collect()
    )
    assert (old.earlier_bills, old.expected_balance) == (13, 100)
    assert (new.earlier_bills, new.expected_balance, new.score, new.unusual) == (
        0,
        None,
        None,
        None,
    )


def test_edge_case_scores_are_finite_except_for_first_bills(spark, odd_dir):
    scores = estimates.unusual_bill_scores(spark, odd_dir).collect()
    assert scores and all(
        math.isfinite(row.score) if row.earlier_bills else row.score is None
        for row in scores
    )
