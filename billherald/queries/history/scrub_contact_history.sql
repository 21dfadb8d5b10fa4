-- uses: masked_hash_key
WITH keyed AS (
    SELECT *,
        (SELECT inner_key FROM masked_hash_key) AS inner_key,
        (SELECT outer_key FROM masked_hash_key) AS outer_key,
        regexp_extract_all(transaction_id, ':([^:]*)-(email|sms)$', 1)[1] AS named_ban,
        regexp_replace(named_ban, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS stripped_ban
    FROM contact_history
),
hashed AS (
    SELECT *, [
        sha256(outer_key || unhex(sha256(inner_key || encode(text)))) FOR text IN [transaction_id, stripped_ban]
    ] AS hashes
    FROM keyed
)
SELECT history_id, ban_hash, campaign_id, status, contact_ts, hashes[1] AS transaction_hash,
    coalesce(hashes[2] = ban_hash, false) AS leaked
FROM hashed
