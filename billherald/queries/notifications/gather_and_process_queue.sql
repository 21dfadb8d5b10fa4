-- uses: gather_campaign_work, ban_hashes, latest_contact
SELECT run_id, campaign_id, count(*) AS input_count,
    count(DISTINCT idempotency_key) FILTER (history_id IS NULL) AS eligible_count,
    count(*) - count(DISTINCT idempotency_key) AS excluded_count,
    count(DISTINCT idempotency_key) FILTER (history_id IS NOT NULL) AS suppressed_count, 0::BIGINT AS error_count
FROM gather_campaign_work
JOIN ban_hashes USING (ban)
LEFT JOIN (FROM latest_contact WHERE campaign_id = 'PENDING_CREDITS') USING (campaign_id, ban_hash)
GROUP BY run_id, campaign_id
