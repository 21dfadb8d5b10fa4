-- uses: fan_out_channels
SELECT campaign_id, moc,
    row_number() OVER (
        PARTITION BY campaign_id, moc ORDER BY sha256(transaction_id), transaction_id
    )::INT AS sample_nbr,
    transaction_id, address, count(*) OVER (PARTITION BY campaign_id, moc) AS stratum_size
FROM fan_out_channels
QUALIFY sample_nbr <= 25
