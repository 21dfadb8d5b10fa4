-- uses: csv_candidates
SELECT record_id, detail_nbr::INT AS detail_nbr, d ->> 'PROMO_ID' AS promo_id, d ->> 'PHONE_NUMBER' AS phone_number,
    try_cast(d ->> 'SRV_ACCS_ID' AS BIGINT) AS srv_accs_id,
    try_cast(d ->> 'CREDIT_AMOUNT' AS DECIMAL(18, 2)) AS credit_amount,
    try_strptime(if(is_credit, d ->> 'EFFECTIVE_DATE', d ->> 'PROMO_EFF_DT'), '%Y-%m-%d')::DATE AS effective_date,
    try_strptime(d ->> 'TRANS_TSTZ', '%Y-%m-%d %H:%M:%S.%g %z') AS trans_ts
FROM (
    SELECT record_id, is_credit, unnest(details) AS d, generate_subscripts(details, 1) AS detail_nbr
    FROM csv_candidates
    WHERE NOT broken
)
