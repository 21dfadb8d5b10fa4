-- Small-business subscriptions with their account, its statements and their bill cycle.
-- uses: keep_segment
SELECT *
FROM keep_segment
JOIN accounts USING (acct_id, bill_sys_geo_id)
JOIN bill_cycles USING (bill_cycle_id, market_id)
WHERE bill_sys_geo_id = 2
