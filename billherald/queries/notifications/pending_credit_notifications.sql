-- uses: credit_decisions, deliver_outbox
SELECT transaction_id, sha256(transaction_id || '|' || status) AS history_id, ban_hash, campaign_id,
    upper(moc) AS channel_type, status, enqueued_ts AS contact_ts
FROM (
    SELECT *, idempotency_key || '-' || moc AS transaction_id, if(held, 'SUPPRESSED', 'CONTACTED') AS status
    FROM (SELECT *, unnest(['email', 'sms']) AS moc FROM credit_decisions)
)
WHERE held OR transaction_id IN (SELECT transaction_id FROM deliver_outbox WHERE result = 'DELIVERED')
