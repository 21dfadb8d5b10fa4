-- uses: csv_messages
SELECT concat('manual-run-1:PROMOTION_EXPIRY:', ban, '-', moc) AS transaction_id, moc, address,
    coalesce(first_name, '') AS first_name, right(coalesce(ban, ''), 4) AS ban_last4,
    coalesce(strftime(try_cast(cycle_date AS DATE), '%m-%Y'), '') AS curr_bill_month,
    coalesce(strftime(try_cast(cycle_date AS DATE) + INTERVAL 1 MONTH, '%m-%Y'), '') AS next_bill_month,
    coalesce(try_cast(balance AS DECIMAL(18, 2)), 0) AS current_total,
    coalesce(list_sum(amounts), 0)::DECIMAL(18, 2) AS expiring_total,
    (current_total - expiring_total)::DECIMAL(18, 2) AS estimated_next_total,
    coalesce(try_cast(promo_count AS INT), 0) AS promo_count, least(len(details), 3)::INT AS shown_count
FROM csv_messages
WHERE NOT is_credit
