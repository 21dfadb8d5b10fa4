-- uses: item_results, credit_decisions
SELECT message_seq, i.campaign_id,
    CASE
        WHEN verdict <> 'ACCEPTED' THEN verdict
        WHEN held THEN 'SUPPRESSED'
        WHEN message_count = 0 THEN 'NO_ADDRESS'
        WHEN failure IS NOT NULL THEN 'FAILED'
        WHEN delivered_count = message_count THEN 'HANDED_OFF'
        ELSE 'PENDING'
    END AS outcome,
    if(held, 0, delivered_count) AS delivered_count
FROM item_results i LEFT JOIN credit_decisions USING (message_seq)
