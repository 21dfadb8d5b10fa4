-- The service's answers with their class, their channel and their place among their message's answers.
SELECT *,
    CASE
        WHEN http_status < 300 THEN 'success'
        WHEN http_status BETWEEN 400 AND 499 AND http_status <> 429 THEN 'permanent'
        ELSE 'retryable'
    END AS class,
    split_part(transaction_id, '-', -1) AS moc,
    row_number() OVER (PARTITION BY transaction_id ORDER BY sent_ts, attempt_id)::INT AS place
FROM delivery_attempts
