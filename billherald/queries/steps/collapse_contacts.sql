-- uses: wireless_contacts
SELECT ban, count(*) AS profile_count, max(email) AS cg_email, max(first_name) AS cg_first_nm,
    max(phone) AS cg_phone_nbr, max(profile_login) AS cg_profile_slid, max(responder_ind) AS cg_fn_ind
FROM wireless_contacts
GROUP BY ban
