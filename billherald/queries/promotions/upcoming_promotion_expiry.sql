-- uses: merge_promotion_state, trade_in_ids
SELECT acct_id, (
    date_trunc('month', next_credit_date) + to_months(total_count - applied_count - 1)
)::DATE AS final_month,
    count(*) AS promo_count, count(DISTINCT line_id) AS line_count,
    (-coalesce(sum(credit_amount), 0))::DECIMAL(18, 2) AS bill_increase
FROM merge_promotion_state SEMI JOIN trade_in_ids USING (promo_key)
WHERE status = 'A' AND acct_id IS NOT NULL AND next_credit_date IS NOT NULL
    AND total_count - applied_count BETWEEN 1 AND 3
GROUP BY ALL
