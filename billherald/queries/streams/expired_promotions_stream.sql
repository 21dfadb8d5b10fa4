-- uses: coded_transactions
SELECT line_id, promo_key, min(status_date) AS first_status_date, count(*) AS version_count
FROM coded_transactions
WHERE status = 'E' AND NOT deleted AND line_id IS NOT NULL AND promo_key IS NOT NULL
GROUP BY line_id, promo_key
