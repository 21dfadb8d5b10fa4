-- uses: fan_out_channels
WITH keyed AS (
    SELECT m.*, w.enqueued_ts, date_trunc('week', timezone('UTC', w.enqueued_ts))::DATE AS week_start,
        if(moc = 'email', lower(trim(address, ' ')), regexp_replace(address, '[^0-9]', '', 'g')) AS contact
    FROM fan_out_channels m JOIN work_items w USING (message_seq)
),
judged AS (
    SELECT *, if(contact = '', transaction_id, first_value(transaction_id) OVER (
        PARTITION BY campaign_id, moc, contact, week_start ORDER BY enqueued_ts, message_seq
    )) AS kept_transaction_id
    FROM keyed
)
SELECT transaction_id, contact, week_start, kept_transaction_id <> transaction_id AS held, kept_transaction_id
FROM judged
