SELECT w.message_seq, w.domain_name = 'BILLING' AS readable, r.* EXCLUDE (message_seq)
FROM work_items w
LEFT JOIN (
    SELECT message_seq, run_id, campaign_id, coalesce(ban, '') AS ban, idempotency_key,
        coalesce(attempt_count, 0) AS attempt_count, coalesce(manual_run, false) AS manual_run,
        sha256(source_context) AS context_sha256
    FROM work_items
    WHERE domain_name = 'BILLING'
) r USING (message_seq)
