-- uses: classed_attempts
SELECT split_part(transaction_id, ':', 1) AS run_id, moc, if(handed_off, 'HANDED_OFF', 'FAILED') AS handoff_status,
    count(DISTINCT transaction_id) AS record_count, count(*) FILTER (class = 'success') AS success_attempts,
    count(*) FILTER (class = 'permanent') AS permanent_attempts,
    count(*) FILTER (class = 'retryable') AS retryable_attempts
FROM (SELECT *, bool_or(class = 'success') OVER (PARTITION BY transaction_id) AS handed_off FROM classed_attempts)
GROUP BY ALL
