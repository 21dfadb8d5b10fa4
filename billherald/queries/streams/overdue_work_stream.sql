SELECT message_seq, campaign_id, enqueued_ts, count(attempt_id) AS failed_attempts
FROM (SELECT *, idempotency_key || unnest(['-email', '-sms']) AS expected_id FROM work_items)
LEFT JOIN delivery_attempts ON transaction_id = expected_id
    AND sent_ts BETWEEN enqueued_ts AND enqueued_ts + INTERVAL 1 HOUR
WHERE campaign_id IN ('PENDING_CREDITS', 'PROMOTION_EXPIRY') AND manual_run IS NOT TRUE
GROUP BY ALL
HAVING count(*) FILTER (http_status < 300) = 0
