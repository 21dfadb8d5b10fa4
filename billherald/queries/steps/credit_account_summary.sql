-- uses: pending_credit_audience, line_details
SELECT a.* EXCLUDE (credit_details) REPLACE (t.credits AS current_credit_count), t.detail_total
FROM pending_credit_audience a
JOIN (
    SELECT ban, count(*) AS credits, coalesce(sum(credit_amount), 0)::DECIMAL(18, 2) AS detail_total
    FROM line_details
    GROUP BY ban
) t ON t.ban IS NOT DISTINCT FROM a.ban
