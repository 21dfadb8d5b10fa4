-- uses: daily_credit_audiences, daily_expiry_accounts
SELECT ban,
    CASE WHEN e.ban IS NULL THEN 'CREDITS_ONLY' WHEN c.ban IS NULL THEN 'EXPIRY_ONLY' ELSE 'BOTH' END AS membership,
    coalesce(c.current_credit_count, 0) AS credit_count, coalesce(e.completed_promo_count, 0) AS promo_count,
    coalesce(c.detail_total, 0) AS new_credit_total, coalesce(e.detail_total, 0) AS expiring_total,
    (new_credit_total - expiring_total)::DECIMAL(18, 2) AS net_bill_change
FROM (FROM daily_credit_audiences WHERE added_date = DATE '2026-09-02') c
FULL JOIN (FROM daily_expiry_accounts WHERE load_date = DATE '2026-09-04') e USING (ban)
WHERE ban <> ''
