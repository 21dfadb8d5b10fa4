-- uses: ban_hashes
WITH asked AS (
    SELECT campaign_id, ban_hash, enqueued_ts, unnest([7, 14, 30, 60, 90]) AS window_days
    FROM work_items w JOIN ban_hashes b ON b.ban = coalesce(w.ban, '')
    WHERE campaign_id IN ('PENDING_CREDITS', 'PROMOTION_EXPIRY')
        AND message_seq IN (SELECT min(message_seq) FROM work_items GROUP BY idempotency_key)
)
SELECT campaign_id, window_days, count(*) AS item_count, count(*) FILTER (held) AS suppressed_count,
    count(DISTINCT ban_hash) FILTER (held) AS suppressed_accounts
FROM (
    SELECT *, EXISTS (
        FROM contact_history h
        WHERE h.ban_hash = a.ban_hash AND h.campaign_id = a.campaign_id AND h.status = 'CONTACTED'
            AND h.contact_ts BETWEEN a.enqueued_ts - to_hours(24 * a.window_days) AND a.enqueued_ts
    ) AS held
    FROM asked a
)
GROUP BY campaign_id, window_days
