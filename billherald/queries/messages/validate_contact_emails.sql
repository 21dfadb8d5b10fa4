SELECT ban, email, profile_login, valid[1] AS email_valid, valid[2] AS login_valid, valid[3] AS recipient_valid
FROM (
    SELECT *, [
        coalesce(
            regexp_full_match(address, '[^\t-\r\x1c-\x1f\x85\p{Z}]*\n?')
                AND regexp_full_match(rtrim(address, chr(10)), '[^@]+@[^@]+\.[^@]+'),
            false
        )
        FOR address IN [email, profile_login, coalesce(nullif(profile_login, ''), email)]
    ] AS valid
    FROM contact_profiles
)
