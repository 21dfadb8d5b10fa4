-- uses: keep_trade_ins, coded_transactions
SELECT *
FROM keep_trade_ins ANTI JOIN (FROM coded_transactions WHERE status = 'E' AND NOT deleted) USING (line_id, promo_key)
