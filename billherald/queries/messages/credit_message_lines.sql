-- uses: shown_details
SELECT message_seq, sequence, coalesce(nullif(d ->> 'CREDIT_TYPE', ''), 'Trade In') AS credit_type,
    coalesce(nullif(d ->> 'CREDIT_NAME', ''), credit_type) AS credit_name, amount AS credit_amount, line_last4,
    coalesce(nullif(d ->> 'POSTING_DATE', ''), strftime(
        if(
            regexp_full_match(close_day, '[0-9]+') AND try_cast(close_day AS BIGINT) >= day(queued),
            queued, queued + INTERVAL 1 MONTH
        ),
        '%m-%Y'
    )) AS posting_date
FROM shown_details
WHERE campaign_id = 'PENDING_CREDITS'
