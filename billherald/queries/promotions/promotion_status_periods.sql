-- uses: coded_transactions
WITH days AS (
    FROM coded_transactions
    WHERE line_id IS NOT NULL AND promo_seq IS NOT NULL AND status IS NOT NULL AND status_date IS NOT NULL
        AND promo_key NOT IN ('', 'NULL') AND NOT deleted
    QUALIFY row_number() OVER (
        PARTITION BY line_id, promo_key, promo_seq, status_date
        ORDER BY update_ts DESC NULLS FIRST, load_ts DESC NULLS FIRST, trans_ts DESC NULLS FIRST, status DESC
    ) = 1
),
periods AS (
    SELECT line_id, promo_key, promo_seq, status, island, min(status_date) AS valid_from, count(*) AS event_days
    FROM (
        SELECT *, row_number() OVER (PARTITION BY line_id, promo_key, promo_seq ORDER BY status_date)
            - row_number() OVER (PARTITION BY line_id, promo_key, promo_seq, status ORDER BY status_date) AS island
        FROM days
    )
    GROUP BY ALL
)
SELECT line_id, promo_key, promo_seq, valid_from,
    lead(valid_from) OVER (PARTITION BY line_id, promo_key, promo_seq ORDER BY valid_from) AS valid_to, status,
    event_days
FROM periods
