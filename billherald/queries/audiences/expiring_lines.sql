-- Each day's completions, once per matching line and current statement.
-- uses: daily_completions, addressable_lines
SELECT t.*, l.ban, l.curr_fan_id, l.bill_sys_geo_id, l.bill_cycle_id, l.bill_close_day, l.bill.cycle_date,
    l.bill.balance_due
FROM daily_completions t
JOIN (SELECT *, unnest(statements) AS bill FROM addressable_lines) l USING (line_id, acct_id)
WHERE l.bill.current_ind = 'Y' AND t.load_date IS NOT NULL
