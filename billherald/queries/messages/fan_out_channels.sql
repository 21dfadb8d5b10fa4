-- uses: judged_items
SELECT idempotency_key || '-' || moc AS transaction_id, message_seq, campaign_id, moc, address,
    coalesce(c ->> 'CG_FIRST_NM', '') AS first_name, coalesce(c ->> 'CG_PROFILE_SLID', '') <> '' AS online_registered,
    right(coalesce(c ->> 'BAN', ''), 4) AS ban_last4
FROM (
    SELECT *, unnest(['email', 'sms']) AS moc,
        unnest([coalesce(nullif(c ->> 'CG_PROFILE_SLID', ''), c ->> 'CG_EMAIL'), c ->> 'CG_PHONE_NBR']) AS address
    FROM judged_items
    WHERE verdict = 'ACCEPTED'
)
WHERE address <> ''
