-- uses: classed_attempts
WITH channels AS (
    SELECT regexp_replace(transaction_id, '-(email|sms)$', '') AS idempotency_key, moc,
        bool_or(class = 'success') AS delivered, count(*) AS attempts,
        last(http_status ORDER BY place) AS last_status, last(class ORDER BY place) AS last_class
    FROM classed_attempts
    WHERE regexp_matches(transaction_id, '-(email|sms)$')
    GROUP BY ALL
)
SELECT idempotency_key, lost.moc AS missing_moc, lost.attempts AS failed_attempts, lost.last_status,
    lost.last_class <> 'permanent' AS retryable
FROM channels lost JOIN channels other USING (idempotency_key)
WHERE other.delivered AND NOT lost.delivered
