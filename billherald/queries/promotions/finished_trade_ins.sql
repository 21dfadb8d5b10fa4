-- The newest completing version of every trade-in, whenever it was loaded.
-- uses: completing_versions
SELECT *
FROM completing_versions
QUALIFY row_number() OVER (PARTITION BY line_id, promo_key, promo_seq ORDER BY version_nbr) = 1
