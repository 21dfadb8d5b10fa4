-- The promotion-expiry accounts of every load day, before contacts are attached.
-- uses: expiring_lines
SELECT load_date, ban, max(acct_id) AS acct_id, max(curr_fan_id) AS curr_fan_id,
    max(bill_sys_geo_id) AS bill_sys_geo_id, count(*) AS completed_promo_count,
    max(bill_cycle_id) AS bill_cycle_id, max(bill_close_day) AS bill_close_day,
    max(cycle_date) AS current_bill_cycle_date, max(strftime(cycle_date, '%b %Y')) AS current_bill_month_year,
    max(balance_due) AS current_total_balance_due,
    list(detail ORDER BY phone_number, detail) AS promo_details,
    coalesce(sum(credit_amount), 0)::DECIMAL(18, 2) AS detail_total
FROM (
    SELECT *, struct_pack(
        promo_id, promo_seq_nbr := promo_seq, phone_number, srv_accs_id := line_id, promo_sts_cd := status_cd,
        promo_sts_rsn_cd := status_reason_cd, promo_sts_dt := status_date, promo_eff_dt := effective_date,
        crdt_start_dt := credit_start_date, crdt_start_seq_nbr := credit_start_seq, nxt_crdt_dt := next_credit_date,
        promo_end_dt := end_date, credit_amount, applications_applied := applied_count,
        total_applications := total_count, applications_remaining := total_count - applied_count, trans_type_cd,
        trans_sub_type_cd, trans_tstz := trans_ts, promo_update_date := update_ts, promo_load_date := load_ts
    ) AS detail
    FROM expiring_lines
)
GROUP BY load_date, ban
