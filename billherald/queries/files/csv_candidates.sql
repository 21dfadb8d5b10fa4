-- The fields of each data line of the CSV exports, its details as a list of JSON values, and whether it is broken.
WITH split AS (
    SELECT record_id, file_name, starts_with(file_name, 'credits_') AS is_credit,
        [
            nullif(if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell), '')
            FOR cell IN regexp_extract_all(raw_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS cells
    FROM candidate_exports
    WHERE ends_with(file_name, '.csv') AND raw_text <> '' AND NOT starts_with(upper(raw_text), 'BAN,')
),
named AS (
    SELECT record_id, file_name, is_credit, cells[1] AS ban, cells[2] AS acct_id, cells[3] AS curr_fan_id,
        cells[7] AS close_day, if(is_credit, cells[4], NULL) AS platform, if(is_credit, NULL, cells[5]) AS promo_count,
        if(is_credit, NULL, cells[8]) AS cycle_date, if(is_credit, NULL, cells[10]) AS balance,
        if(is_credit, cells[8:], cells[11:]) AS rest,
        rest[1] AS email, rest[2] AS first_name, rest[3] AS phone, rest[4] AS login, rest[5] AS responder,
        CASE
            WHEN rest[6] IS NULL THEN 'EMPTY'
            WHEN json_valid(rest[6]) THEN 'PARSED'
            WHEN json_valid(replace(rest[6], '""', '"')) THEN 'REPAIRED'
            ELSE 'UNREADABLE'
        END AS details_state,
        CASE details_state
            WHEN 'PARSED' THEN rest[6]
            WHEN 'REPAIRED' THEN replace(rest[6], '""', '"')
        END AS details_text
    FROM split
)
SELECT *, coalesce(json_extract(details_text, '$[*]'), []) AS details,
    coalesce(
        details_state = 'UNREADABLE'
        OR json_type(details_text) NOT IN ('ARRAY', 'NULL') AND details_text <> '""'
        OR len([d FOR d IN details IF json_type(d) <> 'OBJECT']) > 0
        OR cycle_date IS NOT NULL AND try_strptime(cycle_date, '%Y-%m-%d') IS NULL
        OR len([
            n FOR n IN [balance, promo_count] || [d ->> 'CREDIT_AMOUNT' FOR d IN details]
            IF NOT regexp_full_match(n, '(-?([0-9]+\.?[0-9]*|\.[0-9]+))?')
        ]) > 0,
        false
    ) AS broken
FROM named
