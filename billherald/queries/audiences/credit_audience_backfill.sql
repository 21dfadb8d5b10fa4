-- uses: daily_credit_audiences
SELECT added_date, ban, acct_id, current_credit_count, line_count, detail_total AS credit_total, bill_close_day,
    cg_email
FROM daily_credit_audiences
