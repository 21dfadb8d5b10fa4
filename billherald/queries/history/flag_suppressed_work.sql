-- uses: ban_hashes
SELECT w.message_seq, b.ban_hash, h.history_id IS NOT NULL AS suppressed, h.contact_ts AS last_contact_ts,
    CASE WHEN suppressed THEN coalesce(nullif(h.reason_code, ''), 'RECENT_CAMPAIGN_CONTACT') END AS reason
FROM work_items w
JOIN ban_hashes b ON b.ban = coalesce(w.ban, '')
LEFT JOIN contact_history h ON h.ban_hash = b.ban_hash AND h.campaign_id = w.campaign_id AND h.status = 'CONTACTED'
    AND h.contact_ts BETWEEN w.enqueued_ts - INTERVAL 720 HOURS AND w.enqueued_ts
QUALIFY row_number() OVER (PARTITION BY w.message_seq ORDER BY h.contact_ts DESC, h.history_id DESC) = 1
