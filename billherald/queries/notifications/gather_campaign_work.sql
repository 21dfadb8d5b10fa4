-- uses: run_candidates
SELECT 'run-1' AS run_id, campaign_id, 'BILLING' AS domain_name, coalesce(ban, '') AS ban,
    concat('run-1:', campaign_id, ':', coalesce(nullif(ban, ''), acct_id::VARCHAR)) AS idempotency_key,
    sha256(idempotency_key) AS correlation_id, 0 AS attempt_count, false AS manual_run, detail_count, detail_total
FROM run_candidates
