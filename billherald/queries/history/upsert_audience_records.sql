WITH counted AS (
    SELECT *, split_part(transaction_id, ':', 1) AS run_id,
        list_position(['FAILED', 'CONTACTED', 'SUPPRESSED', 'EXCLUDED'], upper(status)) AS place
    FROM contact_history
    WHERE contains(transaction_id, ':') AND place IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_id, campaign_id, ban_hash, upper(channel_type) ORDER BY contact_ts DESC, history_id DESC
    ) = 1
)
SELECT run_id, campaign_id, ban_hash,
    ['HANDOFF_FAILED', 'HANDED_OFF', 'EXCLUDED', 'EXCLUDED'][min(place)] AS eligibility_status,
    ['FAILED', 'HANDED_OFF', 'SUPPRESSED', 'PENDING'][min(place)] AS handoff_status,
    max(nullif(reason_code, '')) FILTER (place = first_place) AS reason, max(contact_ts) AS updated_ts
FROM (SELECT *, min(place) OVER (PARTITION BY run_id, campaign_id, ban_hash) AS first_place FROM counted)
GROUP BY run_id, campaign_id, ban_hash
