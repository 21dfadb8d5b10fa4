SELECT ban_hash, run_id, contact_ts, lag(run_id) OVER account AS previous_run_id,
    ((epoch_us(contact_ts) - epoch_us(lag(contact_ts) OVER account)) // 3600000000)::INT AS gap_hours
FROM (
    SELECT ban_hash, split_part(transaction_id, ':', 1) AS run_id, min(contact_ts) AS contact_ts
    FROM contact_history
    WHERE campaign_id = 'PENDING_CREDITS' AND status = 'CONTACTED' AND contains(transaction_id, ':')
    GROUP BY ALL
)
WINDOW account AS (PARTITION BY ban_hash ORDER BY contact_ts, run_id)
QUALIFY contact_ts <= lag(contact_ts) OVER account + INTERVAL 720 HOURS
