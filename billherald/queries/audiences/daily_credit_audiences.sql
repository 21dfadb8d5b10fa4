-- The pending-credit audience of every day, with every lookup row joined as it is.
-- uses: judged_activity, addressable_lines, numbered_organizations
SELECT a.added_date, l.ban, max(l.acct_id) AS acct_id, max(l.curr_fan_id) AS curr_fan_id,
    max(o.platform_handler) AS platform_handler, count(*) AS current_credit_count,
    max(l.bill_cycle_id) AS bill_cycle_id, max(l.bill_close_day) AS bill_close_day,
    max(p.email) AS cg_email, max(p.first_name) AS cg_first_nm, max(p.phone) AS cg_phone_nbr,
    max(p.profile_login) AS cg_profile_slid, max(p.responder_ind) AS cg_fn_ind,
    list(
        struct_pack(
            a.promo_id, l.phone_number, srv_accs_id := l.line_id, a.credit_amount, a.effective_date, a.added_date
        )
        ORDER BY l.phone_number, a.promo_id, l.line_id, a.credit_amount, a.effective_date
    ) AS credit_details,
    count(DISTINCT l.line_id) AS line_count,
    coalesce(sum(a.credit_amount), 0)::DECIMAL(18, 2) AS detail_total
FROM judged_activity a
JOIN addressable_lines l USING (line_id)
JOIN numbered_organizations o USING (fan)
LEFT JOIN contact_profiles p ON p.account_type = 'WIRELESS' AND trim(p.ban, ' ') = trim(l.ban, ' ')
WHERE a.failed_rule IS NULL AND a.added_date IS NOT NULL
GROUP BY a.added_date, l.ban
