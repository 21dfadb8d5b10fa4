-- uses: fan_out_channels, last_used_answers
SELECT transaction_id, campaign_id, m.moc, coalesce(result, 'PENDING') AS result, coalesce(place, 0) AS attempts,
    http_status AS last_status, sent_ts AS last_sent_ts
FROM fan_out_channels m LEFT JOIN last_used_answers USING (transaction_id)
