-- The history rows that processing the whole queue adds, in both campaigns.
-- uses: pending_credit_notifications, deliver_outbox, fan_out_channels, flag_suppressed_work
SELECT transaction_id, campaign_id, ban_hash, channel_type, status, contact_ts FROM pending_credit_notifications
UNION ALL
SELECT transaction_id, d.campaign_id, ban_hash, upper(d.moc), 'CONTACTED', enqueued_ts
FROM deliver_outbox d
JOIN fan_out_channels USING (transaction_id)
JOIN flag_suppressed_work USING (message_seq)
JOIN work_items USING (message_seq)
WHERE d.campaign_id = 'PROMOTION_EXPIRY' AND result = 'DELIVERED'
