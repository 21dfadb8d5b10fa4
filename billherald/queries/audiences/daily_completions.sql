-- The newest completing version of each promotion on each load day.
-- uses: completing_versions
SELECT *
FROM completing_versions
QUALIFY row_number() OVER (PARTITION BY load_date, line_id, promo_key, promo_seq ORDER BY version_nbr) = 1
