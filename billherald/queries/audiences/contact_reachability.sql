-- uses: small_business_lines, account_contact_book
SELECT market_id, count(*) AS account_count,
    count(*) FILTER (email IS NOT NULL AND phone IS NOT NULL) AS both_count,
    count(*) FILTER (email IS NOT NULL AND phone IS NULL) AS email_only_count,
    count(*) FILTER (email IS NULL AND phone IS NOT NULL) AS sms_only_count,
    count(*) FILTER (email IS NULL AND phone IS NULL) AS unreachable_count,
    count(*) FILTER (online_registered) AS registered_count
FROM (SELECT DISTINCT market_id, trim(ban, ' ') AS ban FROM small_business_lines)
LEFT JOIN account_contact_book USING (ban)
WHERE ban <> ''
GROUP BY market_id
