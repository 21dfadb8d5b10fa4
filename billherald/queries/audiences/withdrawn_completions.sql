-- uses: completed_trade_in_promotions, coded_transactions
SELECT c.line_id, c.promo_key, c.promo_seq, c.acct_id,
    CASE WHEN t.deleted THEN 'DELETED' WHEN t.status IS DISTINCT FROM 'F' THEN 'REOPENED' END AS finding,
    t.update_ts AS withdrawn_ts
FROM completed_trade_in_promotions c
JOIN coded_transactions t ON t.line_id IS NOT DISTINCT FROM c.line_id AND t.promo_key = c.promo_key
    AND t.promo_seq IS NOT DISTINCT FROM c.promo_seq AND t.update_ts > c.update_ts
QUALIFY row_number() OVER (PARTITION BY c.line_id, c.promo_key, c.promo_seq ORDER BY t.version_nbr) = 1
    AND finding IS NOT NULL
