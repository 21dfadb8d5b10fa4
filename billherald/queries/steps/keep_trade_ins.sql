-- uses: valid_promo_ids, trade_in_ids
SELECT * FROM valid_promo_ids SEMI JOIN trade_in_ids USING (promo_key)
