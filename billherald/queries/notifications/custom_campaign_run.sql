-- uses: coded_transactions, account_contact_book
WITH lapses AS (
    SELECT trim(ban, ' ') AS ban, min(status_date) AS first_lapse
    FROM accounts JOIN coded_transactions USING (acct_id)
    WHERE bill_sys_geo_id = 2 AND status = 'E' AND NOT deleted AND trim(ban, ' ') <> ''
    GROUP BY ALL
),
channels AS (
    SELECT ban, first_lapse, first_lapse < DATE '2026-08-01' AND coalesce(email, phone) IS NOT NULL AS reached_first,
        unnest(['EMAIL', 'SMS']) AS channel_type, unnest([email, phone]) AS address
    FROM lapses LEFT JOIN account_contact_book USING (ban)
)
SELECT if(reached_first, 'run-1', 'run-2') AS run_id, ban, channel_type, 'CONTACTED' AS status
FROM channels
WHERE address IS NOT NULL AND first_lapse < DATE '2026-08-29'
UNION ALL
SELECT 'run-2', ban, channel_type, 'SUPPRESSED' FROM channels WHERE reached_first
