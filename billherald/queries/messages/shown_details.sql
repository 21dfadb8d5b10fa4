-- The first three details of each accepted item.
-- uses: judged_items
SELECT * REPLACE (sequence::INT AS sequence),
    coalesce(try_cast(d ->> 'CREDIT_AMOUNT' AS DECIMAL(18, 2)), 0) AS amount,
    right(coalesce(d ->> 'PHONE_NUMBER', ''), 4) AS line_last4
FROM (
    SELECT message_seq, campaign_id, timezone('UTC', enqueued_ts) AS queued, c ->> 'BILL_CLOSE_DAY' AS close_day,
        unnest(details[:3]) AS d, generate_subscripts(details[:3], 1) AS sequence
    FROM judged_items
    WHERE verdict = 'ACCEPTED'
)
