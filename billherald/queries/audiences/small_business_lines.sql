-- uses: addressable_lines
SELECT line_id, acct_id, ban, phone_number, curr_fan_id, market_id, bill_cycle_id, bill_close_day
FROM addressable_lines
