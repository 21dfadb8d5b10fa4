SELECT campaign_id, ban_hash,
    if(regexp_matches(transaction_id, '-(email|sms)$'), regexp_replace(transaction_id, '-(email|sms)$', ''), NULL)
        AS made_by,
    max(contact_ts) AS contact_ts
FROM contact_history
WHERE status = 'CONTACTED'
GROUP BY 1, 2, 3
QUALIFY row_number() OVER (PARTITION BY campaign_id, ban_hash ORDER BY max(contact_ts) DESC, made_by NULLS FIRST) <= 2
