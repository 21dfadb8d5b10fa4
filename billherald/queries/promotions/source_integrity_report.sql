SELECT 'activity_without_line' AS check_name, (SELECT count(*) FROM pending_activity) AS checked_rows,
    count(*) AS failed_rows
FROM pending_activity ANTI JOIN subscriptions USING (line_id, bill_sys_geo_id)
UNION ALL
SELECT 'transaction_without_line', (SELECT count(*) FROM promo_transactions), count(*)
FROM promo_transactions ANTI JOIN subscriptions USING (line_id, acct_id)
UNION ALL
SELECT 'line_without_account', (SELECT count(*) FROM subscriptions), count(*)
FROM subscriptions ANTI JOIN accounts USING (acct_id, bill_sys_geo_id)
UNION ALL
SELECT 'line_repeated', (SELECT count(*) FROM subscriptions), count(*)
FROM subscriptions
SEMI JOIN (SELECT line_id, bill_sys_geo_id FROM subscriptions GROUP BY ALL HAVING count(*) > 1)
    USING (line_id, bill_sys_geo_id)
UNION ALL
SELECT 'ban_shared', (SELECT count(*) FROM accounts), count(*)
FROM accounts a SEMI JOIN accounts b ON nullif(trim(a.ban, ' '), '') = trim(b.ban, ' ') AND a.acct_id <> b.acct_id
UNION ALL
SELECT 'current_statement_not_single', (SELECT count(*) FROM accounts), count(*)
FROM accounts WHERE len([s FOR s IN statements IF s.current_ind = 'Y']) IS DISTINCT FROM 1
UNION ALL
SELECT 'account_without_profile', (SELECT count(*) FROM accounts), count(*)
FROM accounts a ANTI JOIN contact_profiles p ON p.account_type = 'WIRELESS' AND trim(p.ban, ' ') = trim(a.ban, ' ')
