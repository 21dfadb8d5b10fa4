-- uses: judged_activity, small_business_lines
SELECT added_date, reason, count(*) AS activity_count, coalesce(sum(credit_amount), 0)::DECIMAL(18, 2) AS credit_total
FROM (
    SELECT *, coalesce(
        failed_rule, if(line_id IN (SELECT line_id FROM small_business_lines), 'ELIGIBLE', 'NO_ELIGIBLE_LINE')
    ) AS reason
    FROM judged_activity
)
GROUP BY added_date, reason
