-- uses: run_candidates, ban_hashes, relational_history_store
SELECT concat('run-1:', campaign_id, ':', ban, '-', moc) AS transaction_id, campaign_id, ban, moc, address,
    detail_total, bill_month, 'PENDING' AS handoff_status
FROM (
    SELECT *, unnest(['email', 'sms']) AS moc,
        unnest([coalesce(nullif(cg_profile_slid, ''), cg_email), cg_phone_nbr]) AS address
    FROM run_candidates
    JOIN ban_hashes USING (ban)
    ANTI JOIN (FROM relational_history_store WHERE campaign_id = 'PENDING_CREDITS') USING (campaign_id, ban_hash)
)
WHERE ban <> '' AND address <> ''
