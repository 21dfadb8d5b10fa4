-- uses: csv_messages
SELECT concat('manual-run-1:PENDING_CREDITS:', ban, '-', moc) AS transaction_id, moc, address,
    coalesce(first_name, '') AS first_name, coalesce(platform, 'portal') AS platform,
    if(login IS NULL, 'N', 'Y') AS online_registered, right(coalesce(ban, ''), 4) AS ban_last4,
    least(len(details), 3)::INT AS shown_count, coalesce(list_sum(amounts[:3]), 0)::DECIMAL(18, 2) AS shown_total,
    CASE WHEN len(details) > 0 THEN coalesce(
        nullif(details[1] ->> 'POSTING_DATE', ''),
        if(regexp_full_match(close_day, '[0-9]+') AND try_cast(close_day AS BIGINT) >= 15, '12-2026', '01-2027')
    ) END AS first_posting_date
FROM csv_messages
WHERE is_credit
