-- uses: csv_candidates
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY record_id)::INT AS row_nbr, record_id,
    coalesce(ban, '') AS ban,
    if(broken, 0, (coalesce(login, email) IS NOT NULL)::INT + (phone IS NOT NULL)::INT) AS message_count
FROM csv_candidates
QUALIFY row_nbr <= 10
