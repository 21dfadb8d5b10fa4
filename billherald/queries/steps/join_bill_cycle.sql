-- uses: join_account
SELECT * FROM join_account JOIN bill_cycles USING (bill_cycle_id, market_id)
