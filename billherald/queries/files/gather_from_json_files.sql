-- uses: json_candidates
SELECT file_name AS run_id, if(is_credit, 'PENDING_CREDITS', 'PROMOTION_EXPIRY') AS campaign_id,
    coalesce(c ->> 'BAN', '') AS ban, coalesce(c ->> 'CURR_FAN_ID', '') AS fan,
    coalesce(c ->> 'CG_FIRST_NM', '') AS first_name,
    concat(run_id, ':', campaign_id, ':', if(ban = '', c ->> 'ACCT_ID', ban)) AS idempotency_key,
    coalesce(json_array_length(c, if(is_credit, '$.CREDIT_DETAILS', '$.PROMO_DETAILS')), 0)::INT AS detail_count
FROM json_candidates
