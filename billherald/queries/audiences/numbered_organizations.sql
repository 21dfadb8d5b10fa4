-- The organizations whose FAN is a number, and whether each row is that of a small business.
SELECT *,
    trim(fan_id, ' ')::BIGNUM::VARCHAR AS fan,
    liability_cd = 'CRU' AND reporting_acct_nbr IS NOT NULL AND fan_name IS NOT NULL
        AND (entity_type_cd = 'SBA' OR segment_desc = 'MID-MARKET SMALL') AS small_business
FROM organizations
WHERE regexp_full_match(fan_id, ' *[0-9]+ *')
