SELECT campaign_id, ban_hash, contact_ts, history_id, channel_type, reason_code
FROM contact_history
WHERE status = 'CONTACTED'
    AND contact_ts BETWEEN TIMESTAMPTZ '2026-08-06 08:00:00Z' AND TIMESTAMPTZ '2026-09-05 08:00:00Z'
QUALIFY row_number() OVER (PARTITION BY campaign_id, ban_hash ORDER BY contact_ts DESC, history_id DESC) = 1
