-- uses: scope_billing_system
SELECT * EXCLUDE (statements) FROM scope_billing_system JOIN accounts USING (acct_id, bill_sys_geo_id)
