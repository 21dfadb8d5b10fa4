-- uses: completing_versions
SELECT line_id, promo_key, promo_seq, acct_id, credit_amount, update_ts,
    min(load_ts) OVER promotion AS first_load_ts, count(*) OVER promotion AS version_count
FROM completing_versions
WHERE load_ts IS NOT NULL
WINDOW promotion AS (PARTITION BY line_id, promo_key, promo_seq)
QUALIFY version_nbr = min(version_nbr) OVER promotion
