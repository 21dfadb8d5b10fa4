SELECT * FROM promo_transactions WHERE upper(trim(deleted_ind, ' ')) IS DISTINCT FROM 'Y'
