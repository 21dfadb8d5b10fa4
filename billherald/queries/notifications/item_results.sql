-- Each item with what its messages come to if they are sent.
-- uses: judged_items, fan_out_channels, deliver_outbox
SELECT message_seq, i.campaign_id, run_id, coalesce(ban, '') AS ban, idempotency_key, enqueued_ts, verdict,
    count(d.result) AS message_count, count(*) FILTER (d.result = 'DELIVERED')::INT AS delivered_count,
    first(d.result ORDER BY d.moc) FILTER (d.result IN ('REJECTED', 'EXHAUSTED')) AS failure
FROM judged_items i
LEFT JOIN fan_out_channels USING (message_seq)
LEFT JOIN deliver_outbox d USING (transaction_id)
GROUP BY ALL
