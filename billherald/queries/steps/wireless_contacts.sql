SELECT * EXCLUDE (account_type) FROM contact_profiles WHERE account_type = 'WIRELESS'
