-- uses: classed_attempts
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', sent_ts))) AS hour_start, moc,
    count(*) FILTER (class = 'success') AS success_count, count(*) FILTER (class = 'permanent') AS permanent_count,
    count(*) FILTER (class = 'retryable') AS retryable_count, max(latency_ms) AS max_latency_ms,
    count(*) >= 5 AND retryable_count > count(*) / 2 AS outage
FROM classed_attempts
GROUP BY hour_start, moc
