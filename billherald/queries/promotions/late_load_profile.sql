SELECT source_table, lag_days::INT AS lag_days, count(*) AS row_count, any_value(share) AS loaded_share
FROM (
    SELECT *, cume_dist() OVER (PARTITION BY source_table ORDER BY lag_days) AS share
    FROM (
        SELECT 'pending_activity' AS source_table, load_ts::DATE - added_date AS lag_days FROM pending_activity
        UNION ALL
        SELECT 'promo_transactions', load_ts::DATE - status_date FROM promo_transactions
    )
    WHERE lag_days IS NOT NULL
)
GROUP BY ALL
