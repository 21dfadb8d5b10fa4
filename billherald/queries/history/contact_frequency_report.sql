SELECT ban_hash, count(*) AS contact_count, count(DISTINCT campaign_id) AS campaign_count, min(day) AS first_date,
    max(day) AS last_date, max(in_7_days) AS max_in_7_days, min(gap_days)::INT AS min_gap_days
FROM (
    SELECT *, count(*) OVER (account RANGE INTERVAL 6 DAYS PRECEDING) AS in_7_days,
        day - lag(day) OVER account AS gap_days
    FROM (
        SELECT DISTINCT ban_hash, campaign_id, timezone('UTC', contact_ts)::DATE AS day
        FROM contact_history
        WHERE status = 'CONTACTED'
    )
    WINDOW account AS (PARTITION BY ban_hash ORDER BY day)
)
GROUP BY ban_hash
