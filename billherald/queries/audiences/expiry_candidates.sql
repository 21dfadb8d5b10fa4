-- One day's promotion-expiry accounts, once for each spelling of their BAN among the profiles.
-- uses: daily_expiry_accounts, collapse_contacts
SELECT a.* EXCLUDE (load_date, promo_details, detail_total), p.* EXCLUDE (ban, profile_count), promo_details,
    detail_total
FROM daily_expiry_accounts a
LEFT JOIN collapse_contacts p ON trim(p.ban, ' ') = trim(a.ban, ' ')
WHERE a.load_date = DATE '2026-09-04'
