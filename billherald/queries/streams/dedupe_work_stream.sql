SELECT idempotency_key, message_seq, enqueued_ts, run_id, campaign_id
FROM work_items
QUALIFY message_seq = min(message_seq) OVER (PARTITION BY idempotency_key)
