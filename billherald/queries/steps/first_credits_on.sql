SELECT * FROM pending_activity WHERE added_date = DATE '2026-09-02' AND credit_count = 1
