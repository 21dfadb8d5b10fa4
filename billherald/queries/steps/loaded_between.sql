SELECT * FROM promo_transactions WHERE load_ts::DATE = DATE '2026-09-04'
