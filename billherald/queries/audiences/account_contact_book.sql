SELECT trim(ban, ' ') AS ban, count(*) AS profile_count,
    coalesce(nullif(max(profile_login), ''), nullif(max(email), '')) AS email,
    nullif(max(phone), '') AS phone, coalesce(max(first_name), '') AS first_name,
    coalesce(max(profile_login), '') <> '' AS online_registered, max(responder_ind) AS responder_ind
FROM contact_profiles
WHERE account_type = 'WIRELESS' AND trim(ban, ' ') <> ''
GROUP BY trim(ban, ' ')
