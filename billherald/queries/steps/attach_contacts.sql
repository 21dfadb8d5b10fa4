-- uses: join_account, collapse_contacts
SELECT l.*, p.* EXCLUDE (ban) FROM join_account l LEFT JOIN collapse_contacts p ON trim(p.ban, ' ') = trim(l.ban, ' ')
