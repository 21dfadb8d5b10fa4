-- Pending activity with the first rule of its own that it fails, if any.
-- uses: coded_transactions, trade_in_ids
SELECT a.*,
    CASE
        WHEN a.bill_sys_geo_id IS DISTINCT FROM 2 THEN 'OTHER_SYSTEM'
        WHEN a.credit_count IS DISTINCT FROM 1 THEN 'NOT_FIRST_CREDIT'
        WHEN NOT EXISTS (FROM trade_in_ids p WHERE p.promo_key = upper(trim(a.promo_id, ' '))) THEN 'NOT_TRADE_IN'
        WHEN EXISTS (
            FROM coded_transactions t
            WHERE t.line_id = a.line_id AND t.promo_key = upper(trim(a.promo_id, ' ')) AND t.status = 'E'
                AND NOT t.deleted
        ) THEN 'EVER_EXPIRED'
    END AS failed_rule
FROM pending_activity a
