-- uses: daily_credit_audiences, first_trade_in_credits, small_business_lines
SELECT a.ban, a.current_credit_count AS reported_count, t.true_count, a.detail_total AS reported_total, t.true_total
FROM daily_credit_audiences a
JOIN (
    SELECT ban, count(*) AS true_count, coalesce(sum(credit_amount), 0)::DECIMAL(18, 2) AS true_total
    FROM first_trade_in_credits JOIN small_business_lines USING (line_id)
    GROUP BY ban
) t ON t.ban IS NOT DISTINCT FROM a.ban
WHERE a.added_date = DATE '2026-09-02' AND a.current_credit_count > t.true_count
