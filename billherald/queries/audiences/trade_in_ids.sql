-- The catalog ids of trade-in promotions, as they are compared.
SELECT DISTINCT upper(trim(catalog_promo_id, ' ')) AS promo_key
FROM promotions
WHERE trade_required_ind = 'Y' AND sub_type_cd = 'T' AND upper(trim(catalog_promo_id, ' ')) <> 'NULL'
