-- uses: daily_credit_audiences
SELECT * EXCLUDE (added_date, line_count, detail_total)
FROM daily_credit_audiences
WHERE added_date = DATE '2026-09-02'
