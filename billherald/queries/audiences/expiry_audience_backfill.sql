-- uses: expiring_lines
SELECT load_date, ban, count(*) AS completed_promo_count, max(balance_due) AS current_total_balance_due,
    coalesce(sum(credit_amount), 0)::DECIMAL(18, 2) AS expiring_total, count(*) FILTER (repeated) AS repeat_count
FROM (
    SELECT *, EXISTS (
        FROM expiring_lines e
        WHERE e.load_date < d.load_date AND e.ban IS NOT DISTINCT FROM d.ban AND e.line_id = d.line_id
            AND e.promo_key = d.promo_key AND e.promo_seq IS NOT DISTINCT FROM d.promo_seq
    ) AS repeated
    FROM expiring_lines d
)
GROUP BY load_date, ban
