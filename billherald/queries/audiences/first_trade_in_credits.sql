-- uses: judged_activity
SELECT line_id, activity_seq, promo_id, credit_amount, effective_date, added_date
FROM judged_activity
WHERE failed_rule IS NULL AND added_date = DATE '2026-09-02'
