-- Each bill that has an earlier one, with the trade-ins that finished between the two.
-- uses: finished_trade_ins
WITH bills AS (
    SELECT acct_id, s.cycle_date, max(s.balance_due) AS balance
    FROM (SELECT acct_id, unnest(statements) AS s FROM accounts WHERE bill_sys_geo_id = 2)
    WHERE s.cycle_date IS NOT NULL AND s.balance_due IS NOT NULL
    GROUP BY ALL
),
pairs AS (
    SELECT acct_id, cycle_date, lag(cycle_date) OVER account AS previous_date,
        (balance - lag(balance) OVER account)::DECIMAL(18, 2) AS increase
    FROM bills
    WINDOW account AS (PARTITION BY acct_id ORDER BY cycle_date)
    QUALIFY previous_date IS NOT NULL
)
SELECT p.*, count(f.acct_id) AS ended_count, (-coalesce(sum(f.credit_amount), 0))::DECIMAL(18, 2) AS explained
FROM pairs p
LEFT JOIN finished_trade_ins f ON f.acct_id = p.acct_id AND f.status_date >= p.previous_date
    AND f.status_date < p.cycle_date
GROUP BY ALL
