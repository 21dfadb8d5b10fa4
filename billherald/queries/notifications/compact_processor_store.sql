-- uses: process_work_stream, sent_messages
SELECT run_id, p.campaign_id, count(*) AS item_count,
    count(*) FILTER (outcome IN ('DUPLICATE', 'UNKNOWN_CAMPAIGN', 'INVALID', 'MANUAL')) AS set_aside_count,
    sum(delivered_count)::BIGINT AS contacted_rows, 2 * count(*) FILTER (outcome = 'SUPPRESSED') AS suppressed_rows,
    coalesce(sum(dead), 0)::BIGINT AS dead_letter_count, coalesce(sum(pending), 0)::BIGINT AS pending_count
FROM process_work_stream p
JOIN work_items USING (message_seq)
LEFT JOIN (
    SELECT message_seq, count(*) FILTER (result IN ('REJECTED', 'EXHAUSTED')) AS dead,
        count(*) FILTER (result = 'PENDING') AS pending
    FROM sent_messages GROUP BY message_seq
) USING (message_seq)
GROUP BY ALL
