-- uses: scope_billing_system
SELECT * EXCLUDE (account_row)
FROM scope_billing_system
JOIN (
    SELECT account_row, acct_id, bill_sys_geo_id, ban, market_id, max(s.cycle_date) AS current_bill_cycle_date,
        max(strftime(s.cycle_date, '%b %Y')) AS current_bill_month_year,
        max(s.balance_due) AS current_total_balance_due, count(*) AS copies
    FROM (SELECT *, unnest(statements) AS s FROM (SELECT *, row_number() OVER () AS account_row FROM accounts))
    WHERE s.current_ind = 'Y'
    GROUP BY ALL
) USING (acct_id, bill_sys_geo_id)
