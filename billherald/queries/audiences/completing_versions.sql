-- Every version that finishes a trade-in promotion.
-- uses: coded_transactions, trade_in_ids
SELECT *
FROM coded_transactions
WHERE completed AND NOT deleted AND promo_key <> '' AND promo_key IN (SELECT promo_key FROM trade_in_ids)
