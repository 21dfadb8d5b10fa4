SELECT message_seq, len(errors) = 0 AS is_valid, errors
FROM (
    SELECT message_seq, [
        'Missing required field: ' || field
        FOR field IN ['BAN', 'ACCT_ID', 'BILL_CLOSE_DAY', 'CG_FIRST_NM', 'CG_EMAIL', 'CG_FN_IND']
        IF regexp_full_match(coalesce(json_extract_string(c, '$.' || field), ''), '[\t-\r\x1c-\x1f\x85\p{Z}]*')
    ] AS errors
    FROM (SELECT message_seq, if(json_valid(source_context), source_context, 'null') AS c FROM work_items)
)
