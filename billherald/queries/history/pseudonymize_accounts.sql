-- uses: ban_hashes
SELECT line_id, ban_hash, right(h.ban, 4) AS ban_last4, right(coalesce(phone_number, ''), 4) AS phone_last4, curr_fan_id
FROM subscriptions
JOIN accounts a USING (acct_id, bill_sys_geo_id)
JOIN ban_hashes h ON h.ban = coalesce(a.ban, '')
