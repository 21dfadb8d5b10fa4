SELECT load_ts::DATE AS load_date, line_id, acct_id, promo_id, promo_seq, status_cd, credit_amount, end_date, trans_ts,
    load_ts
FROM promo_transactions
WHERE load_ts >= TIMESTAMP '2026-08-01' AND load_ts < TIMESTAMP '2026-09-05'
