-- uses: daily_completions
SELECT line_id, promo_key, promo_seq, acct_id, promo_id, phone_number, status_date, credit_amount, total_count,
    trans_ts, update_ts, load_ts
FROM daily_completions
WHERE load_date = DATE '2026-09-04'
