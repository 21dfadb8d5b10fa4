SELECT campaign_id, ban_hash, history_id, channel_type, contact_ts,
    coalesce(nullif(reason_code, ''), 'RECENT_CAMPAIGN_CONTACT') AS reason,
    contact_ts + INTERVAL 720 HOURS AS suppressed_until
FROM contact_history
WHERE status = 'CONTACTED'
QUALIFY row_number() OVER (PARTITION BY campaign_id, ban_hash ORDER BY contact_ts DESC, history_id DESC) = 1
