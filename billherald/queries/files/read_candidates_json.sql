-- uses: json_candidates
SELECT file_name, if(starts_with(file_name, 'credits_'), 'PENDING_CREDITS', 'PROMOTION_EXPIRY') AS campaign_id,
    c ->> 'BAN' AS ban, try_cast(c ->> 'ACCT_ID' AS BIGINT) AS acct_id, c ->> 'CURR_FAN_ID' AS curr_fan_id,
    try_cast(c ->> 'BILL_CYCLE_ID' AS BIGINT) AS bill_cycle_id,
    try_cast(c ->> 'BILL_CLOSE_DAY' AS INT) AS bill_close_day,
    c ->> 'CG_EMAIL' AS cg_email, c ->> 'CG_FIRST_NM' AS cg_first_nm, c ->> 'CG_PHONE_NBR' AS cg_phone_nbr,
    c ->> 'CG_PROFILE_SLID' AS cg_profile_slid,
    CASE c ->> 'CG_FN_IND' WHEN 'true' THEN true WHEN 'false' THEN false END AS cg_fn_ind,
    if(problem IS NULL, len(details)::INT, NULL) AS detail_count, problem
FROM (
    SELECT *, c -> if(is_credit, 'CREDIT_DETAILS', 'PROMO_DETAILS') AS listed,
        coalesce(json_extract(listed, '$[*]'), []) AS details,
        if(is_credit, NULL, nullif(c ->> 'CURRENT_BILL_CYCLE_DATE', '')) AS bill_date,
        list_concat(
            [d ->> 'CREDIT_AMOUNT' FOR d IN details],
            if(is_credit, [], c ->> ['CURRENT_TOTAL_BALANCE_DUE', 'COMPLETED_PROMO_COUNT', 'CURRENT_PROMO_COUNT'])
        ) AS numbers,
        CASE
            WHEN c IS NULL THEN 'NOT_A_RECORD'
            WHEN json_type(listed) <> 'ARRAY' AND (listed ->> '$') <> '' THEN 'BAD_DETAILS'
            WHEN len([d FOR d IN details IF json_type(d) IS DISTINCT FROM 'OBJECT']) > 0 THEN 'BAD_DETAILS'
            WHEN NOT regexp_full_match(bill_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN 'BAD_DATE'
            WHEN bill_date IS NOT NULL AND try_cast(bill_date AS DATE) IS NULL THEN 'BAD_DATE'
            WHEN len([n FOR n IN numbers IF NOT regexp_full_match(n, '(-?([0-9]+\.?[0-9]*|\.[0-9]+))?')]) > 0
                THEN 'BAD_NUMBER'
        END AS problem
    FROM (
        FROM json_candidates
        UNION ALL BY NAME
        SELECT file_name FROM candidate_exports
        WHERE ends_with(file_name, '.json') AND file_name NOT IN (SELECT file_name FROM json_candidates)
            AND NOT regexp_full_match(coalesce(raw_text, ''), '\s*\[\s*\]\s*')
    )
)
