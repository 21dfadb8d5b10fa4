-- uses: judged_activity, small_business_lines
SELECT added_date, ban, count(*) AS credit_count, coalesce(sum(credit_amount), 0)::DECIMAL(18, 2) AS credit_total,
    max(load_ts) AS last_load_ts
FROM judged_activity JOIN (SELECT DISTINCT line_id, ban FROM small_business_lines WHERE ban <> '') USING (line_id)
WHERE failed_rule IS NULL AND added_date IS NOT NULL
GROUP BY added_date, ban
