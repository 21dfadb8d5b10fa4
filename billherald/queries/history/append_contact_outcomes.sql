SELECT history_id, ban_hash, campaign_id, upper(channel_type) AS channel_type, upper(status) AS status, reason_code,
    contact_ts, timezone('UTC', contact_ts)::DATE AS contact_date
FROM contact_history
WHERE upper(status) IN ('CONTACTED', 'SUPPRESSED', 'EXCLUDED', 'FAILED') AND upper(channel_type) IN ('EMAIL', 'SMS')
