-- One row per sound CSV candidate and channel with an address.
-- uses: csv_candidates
SELECT *, [coalesce(try_cast(d ->> 'CREDIT_AMOUNT' AS DECIMAL(18, 2)), 0) FOR d IN details] AS amounts
FROM (SELECT *, unnest(['email', 'sms']) AS moc, unnest([coalesce(login, email), phone]) AS address FROM csv_candidates)
WHERE NOT broken AND address IS NOT NULL
