SELECT *,
    CASE
        WHEN recorded_count > 0 AND accepted_count = 0 THEN 'NEVER_DELIVERED'
        WHEN accepted_count > 0 AND recorded_count = 0 THEN 'NOT_RECORDED'
        WHEN accepted_count > 1 THEN 'SENT_TWICE'
        WHEN recorded_count > 1 THEN 'RECORDED_TWICE'
    END AS finding
FROM (
    SELECT transaction_id,
        (
            SELECT count(*) FROM contact_history h WHERE h.transaction_id = t.transaction_id AND status = 'CONTACTED'
        ) AS recorded_count,
        (
            SELECT count(*) FROM delivery_attempts a WHERE a.transaction_id = t.transaction_id AND http_status < 300
        ) AS accepted_count
    FROM (SELECT transaction_id FROM contact_history UNION SELECT transaction_id FROM delivery_attempts) t
    WHERE transaction_id IS NOT NULL AND split_part(transaction_id, ':', 1) IN (
        SELECT split_part(transaction_id, ':', 1) FROM contact_history WHERE transaction_id IS NOT NULL
    )
)
WHERE finding IS NOT NULL
