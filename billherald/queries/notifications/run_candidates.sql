-- The candidates of both campaigns for one run.
-- uses: daily_credit_audiences, expiry_candidates
SELECT 'PENDING_CREDITS' AS campaign_id, ban, acct_id, cg_email, cg_phone_nbr, cg_profile_slid,
    len(credit_details)::INT AS detail_count, detail_total, if(bill_close_day >= 5, '09-2026', '10-2026') AS bill_month
FROM daily_credit_audiences
WHERE added_date = DATE '2026-09-02'
UNION ALL
SELECT 'PROMOTION_EXPIRY', ban, acct_id, cg_email, cg_phone_nbr, cg_profile_slid,
    len(promo_details)::INT, detail_total, coalesce(strftime(current_bill_cycle_date + INTERVAL 1 MONTH, '%m-%Y'), '')
FROM expiry_candidates
