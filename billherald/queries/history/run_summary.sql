SELECT run_id, campaign_id, min(start_ts) AS start_ts, max(end_ts) AS end_ts, count(*) AS input_count,
    count(*) FILTER (place = 2) AS eligible_count, count(*) FILTER (place = 4) AS excluded_count,
    count(*) FILTER (place = 3) AS suppressed_count, count(*) FILTER (coalesce(place, 1) = 1) AS error_count
FROM (
    SELECT split_part(transaction_id, ':', 1) AS run_id, campaign_id, ban_hash, min(contact_ts) AS start_ts,
        max(contact_ts) AS end_ts,
        min(list_position(['FAILED', 'CONTACTED', 'SUPPRESSED', 'EXCLUDED'], upper(status))) AS place
    FROM contact_history
    WHERE contains(transaction_id, ':')
    GROUP BY ALL
)
GROUP BY run_id, campaign_id
