-- The hash of every BAN among the accounts and the work items, with '' for null.
-- uses: masked_hash_key
SELECT ban, sha256((SELECT outer_key FROM masked_hash_key) || unhex(sha256((SELECT inner_key FROM masked_hash_key)
    || encode(regexp_replace(ban, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'))))) AS ban_hash
FROM (SELECT coalesce(ban, '') AS ban FROM accounts UNION SELECT coalesce(ban, '') FROM work_items)
