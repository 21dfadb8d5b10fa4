-- uses: first_trade_in_credits, addressable_lines, numbered_organizations, wireless_contacts
SELECT l.ban, promo_id, phone_number, line_id AS srv_accs_id, credit_amount, effective_date, added_date,
    (SELECT count(*) FROM numbered_organizations o WHERE o.fan = l.fan)
        * greatest((SELECT count(*) FROM wireless_contacts p WHERE trim(p.ban, ' ') = trim(l.ban, ' ')), 1) AS copies
FROM first_trade_in_credits JOIN addressable_lines l USING (line_id)
