-- The messages of the items that the processor doesn't suppress, with their first results.
-- uses: deliver_outbox, fan_out_channels, flag_suppressed_work, credit_decisions
SELECT d.*, message_seq, run_id, idempotency_key, ban_hash
FROM deliver_outbox d
JOIN fan_out_channels USING (transaction_id)
JOIN flag_suppressed_work USING (message_seq)
JOIN work_items USING (message_seq)
WHERE message_seq NOT IN (SELECT message_seq FROM credit_decisions WHERE held)
