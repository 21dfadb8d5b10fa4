-- Work items with their candidate as JSON, its details as a list of JSON values, and their verdict.
WITH parsed AS (
    SELECT *, if(json_valid(source_context), source_context, 'null')::JSON AS c,
        json_extract(c, if(campaign_id = 'PENDING_CREDITS', '$.CREDIT_DETAILS', '$.PROMO_DETAILS')) AS details_value,
        coalesce(json_extract(details_value, '$[*]'), []) AS details
    FROM work_items
)
SELECT * EXCLUDE (source_context, details_value),
    CASE
        WHEN message_seq > min(message_seq) OVER (PARTITION BY idempotency_key) THEN 'DUPLICATE'
        WHEN campaign_id NOT IN ('PENDING_CREDITS', 'PROMOTION_EXPIRY') THEN 'UNKNOWN_CAMPAIGN'
        WHEN json_type(c) <> 'OBJECT'
            OR json_type(details_value) NOT IN ('ARRAY', 'NULL') AND details_value::VARCHAR <> '""'
            OR len([d FOR d IN details IF json_type(d) <> 'OBJECT']) > 0
            OR (c ->> 'CURRENT_BILL_CYCLE_DATE') <> ''
                AND try_strptime(c ->> 'CURRENT_BILL_CYCLE_DATE', '%Y-%m-%d') IS NULL
            OR len([
                n FOR n IN [
                    c ->> 'CURRENT_TOTAL_BALANCE_DUE', c ->> 'CURRENT_PROMO_COUNT', c ->> 'COMPLETED_PROMO_COUNT'
                ]
                    || [d ->> 'CREDIT_AMOUNT' FOR d IN details]
                IF NOT regexp_full_match(n, '(-?([0-9]+\.?[0-9]*|\.[0-9]+))?')
            ]) > 0
            THEN 'INVALID'
        WHEN manual_run THEN 'MANUAL'
        ELSE 'ACCEPTED'
    END AS verdict
FROM parsed
