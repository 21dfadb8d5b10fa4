SELECT *, upper(trim(promo_id, ' ')) AS promo_key FROM pending_activity WHERE promo_key <> 'NULL'
