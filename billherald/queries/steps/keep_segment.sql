-- uses: small_business_segment
SELECT *, CASE WHEN regexp_full_match(curr_fan_id, ' *[0-9]+ *') THEN trim(curr_fan_id, ' ')::BIGNUM::VARCHAR END AS fan
FROM subscriptions
WHERE fan IN (FROM small_business_segment)
