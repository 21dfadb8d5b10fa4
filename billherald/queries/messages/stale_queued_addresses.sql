-- uses: fan_out_channels, account_contact_book
SELECT transaction_id, moc, address AS queued_address, if(moc = 'email', b.email, b.phone) AS current_address,
    if(current_address IS NULL, 'REMOVED', 'CHANGED') AS finding
FROM fan_out_channels
JOIN work_items w USING (message_seq)
JOIN account_contact_book b ON b.ban = trim(w.ban, ' ')
WHERE lower(trim(address, ' ')) IS DISTINCT FROM lower(trim(current_address, ' '))
