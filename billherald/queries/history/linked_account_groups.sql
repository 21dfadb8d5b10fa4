WITH RECURSIVE profiles AS (
    SELECT trim(ban, ' ') AS ban, lower(trim(email, ' ')) AS email, regexp_replace(phone, '[^0-9]', '', 'g') AS phone
    FROM contact_profiles
    WHERE account_type = 'WIRELESS' AND trim(ban, ' ') <> ''
),
contacts AS (
    FROM (
        SELECT ban, 'email ' || email AS contact FROM profiles WHERE email <> ''
        UNION
        SELECT ban, 'phone ' || phone FROM profiles WHERE length(phone) = 10
    )
    QUALIFY count(*) OVER (PARTITION BY contact) <= 50
),
reached AS (
    SELECT ban, ban AS other FROM profiles
    UNION
    SELECT r.ban, b.ban FROM reached r JOIN contacts a ON a.ban = r.other JOIN contacts b USING (contact)
)
SELECT ban, min(other) AS group_ban, count(DISTINCT other) AS group_size FROM reached GROUP BY ban
