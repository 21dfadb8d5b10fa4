SELECT acct_id, bill_sys_geo_id, s.cycle_date, s.balance_due
FROM (SELECT *, unnest(statements) AS s FROM accounts)
WHERE s.current_ind = 'Y'
