-- uses: judged_items
SELECT message_seq,
    coalesce(strftime(try_cast(c ->> 'CURRENT_BILL_CYCLE_DATE' AS DATE), '%m-%Y'), '') AS curr_bill_month,
    coalesce(
        strftime(try_cast(c ->> 'CURRENT_BILL_CYCLE_DATE' AS DATE) + INTERVAL 1 MONTH, '%m-%Y'), ''
    ) AS next_bill_month,
    coalesce(try_cast(c ->> 'CURRENT_TOTAL_BALANCE_DUE' AS DECIMAL(18, 2)), 0) AS current_total,
    coalesce(
        list_sum([try_cast(d ->> 'CREDIT_AMOUNT' AS DECIMAL(18, 2)) FOR d IN details]), 0
    )::DECIMAL(18, 2) AS expiring_total,
    (current_total - expiring_total)::DECIMAL(18, 2) AS estimated_next_total,
    coalesce(
        try_cast(c ->> 'CURRENT_PROMO_COUNT' AS INT), try_cast(c ->> 'COMPLETED_PROMO_COUNT' AS INT), 0
    ) AS promo_count
FROM judged_items
WHERE verdict = 'ACCEPTED' AND campaign_id = 'PROMOTION_EXPIRY'
