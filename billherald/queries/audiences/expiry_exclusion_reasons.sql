-- uses: coded_transactions, trade_in_ids, addressable_lines
SELECT load_date, reason, count(*) AS transaction_count
FROM (
    SELECT load_date,
        CASE
            WHEN NOT EXISTS (FROM trade_in_ids p WHERE p.promo_key = t.promo_key AND p.promo_key <> '')
                THEN 'NOT_TRADE_IN'
            WHEN NOT completed THEN 'NOT_COMPLETED'
            WHEN deleted THEN 'DELETED'
            WHEN version_nbr > min(version_nbr) OVER (
                PARTITION BY load_date, line_id, promo_key, promo_seq, completed, deleted
            )
                THEN 'OLDER_VERSION'
            WHEN NOT EXISTS (FROM addressable_lines l WHERE l.line_id = t.line_id AND l.acct_id = t.acct_id)
                THEN 'NO_ELIGIBLE_LINE'
            WHEN NOT EXISTS (
                FROM addressable_lines l
                WHERE l.line_id = t.line_id AND l.acct_id = t.acct_id
                    AND list_contains([s.current_ind FOR s IN l.statements], 'Y')
            ) THEN 'NO_STATEMENT'
            ELSE 'ELIGIBLE'
        END AS reason
    FROM coded_transactions t
)
GROUP BY load_date, reason
