-- uses: coded_transactions
SELECT * EXCLUDE (status, deleted, completed, load_date, version_nbr) FROM coded_transactions WHERE version_nbr = 1
