-- uses: judged_items
SELECT message_seq, run_id, campaign_id, coalesce(ban, '') AS ban, coalesce(account_id, '') AS account_id,
    coalesce(attempt_count, 0) AS attempt_count, verdict
FROM judged_items
