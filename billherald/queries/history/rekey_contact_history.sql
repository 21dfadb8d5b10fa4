-- uses: ban_hashes
WITH next_key AS (
    SELECT unhex(string_agg(printf('%02x', xor(byte, 54)), '' ORDER BY place)) AS inner_key,
        unhex(string_agg(printf('%02x', xor(byte, 92)), '' ORDER BY place)) AS outer_key
    FROM (SELECT place, greatest(unicode(substr('next-secret', place, 1)), 0) AS byte FROM range(1, 65) places(place))
),
changes AS (
    SELECT DISTINCT ban_hash, sha256(outer_key || unhex(sha256(inner_key || encode(
        regexp_replace(ban, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g')
    )))) AS new_hash
    FROM ban_hashes, next_key
)
SELECT history_id, coalesce(new_hash, ban_hash) AS ban_hash, new_hash IS NOT NULL AS rekeyed, campaign_id, channel_type,
    status, reason_code, transaction_id, contact_ts, created_ts
FROM contact_history LEFT JOIN changes USING (ban_hash)
