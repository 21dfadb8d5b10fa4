-- uses: coded_transactions
SELECT line_id, promo_key, promo_seq, acct_id, status, applied_count, total_count, credit_amount, next_credit_date,
    update_ts
FROM coded_transactions
WHERE line_id IS NOT NULL AND promo_seq IS NOT NULL AND update_ts IS NOT NULL AND promo_key NOT IN ('', 'NULL')
QUALIFY row_number() OVER (PARTITION BY line_id, promo_key, promo_seq ORDER BY version_nbr) = 1 AND NOT deleted
