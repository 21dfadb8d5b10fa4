-- All messages go at one instant, so of an account's items the first one that gets through holds back the later ones.
-- uses: deliver_outbox, fan_out_channels, flag_suppressed_work
WITH pending AS (
    SELECT d.*, message_seq, f.ban_hash,
        EXISTS (
            FROM contact_history h
            WHERE h.campaign_id = d.campaign_id AND h.ban_hash = f.ban_hash AND h.status = 'CONTACTED'
                AND h.contact_ts BETWEEN TIMESTAMPTZ '2026-08-08 00:00:00Z' AND TIMESTAMPTZ '2026-09-07 00:00:00Z'
                AND coalesce(h.transaction_id, '') NOT IN (idempotency_key || '-email', idempotency_key || '-sms')
        ) AS reached
    FROM deliver_outbox d
    JOIN fan_out_channels USING (transaction_id)
    JOIN flag_suppressed_work f USING (message_seq)
    JOIN work_items USING (message_seq)
    WHERE NOT (f.suppressed AND d.campaign_id = 'PENDING_CREDITS')
),
judged AS (
    SELECT *, campaign_id = 'PENDING_CREDITS' AND (reached OR coalesce(
        min(message_seq) FILTER (NOT reached AND result = 'DELIVERED') OVER account < message_seq, false
    )) AS held
    FROM pending WINDOW account AS (PARTITION BY campaign_id, ban_hash)
)
SELECT transaction_id, message_seq, campaign_id, moc, if(held, 'SUPPRESSED', j.result) AS result,
    if(held, 0, j.attempts) AS attempts, if(held, NULL, j.last_status) AS last_status,
    if(NOT held AND j.result = 'DELIVERED', TIMESTAMPTZ '2026-09-07 00:00:00Z', NULL) AS contact_ts
FROM judged j
