-- uses: coded_transactions
SELECT * EXCLUDE (promo_key, status, deleted, completed, load_date, version_nbr) FROM coded_transactions WHERE completed
