-- uses: item_results, expiry_bill_impact
SELECT run_id, ban,
    CASE
        WHEN failure IS NOT NULL THEN 'HANDOFF_FAILED'
        WHEN all_delivered THEN 'HANDED_OFF'
        ELSE 'ELIGIBLE'
    END AS eligibility_status,
    CASE
        WHEN failure IS NOT NULL THEN 'FAILED'
        WHEN all_delivered THEN 'HANDED_OFF'
        ELSE 'PENDING'
    END AS handoff_status,
    failure AS handoff_error_code, delivered_count, estimated_next_total
FROM (SELECT *, message_count > 0 AND delivered_count = message_count AS all_delivered FROM item_results)
JOIN expiry_bill_impact USING (message_seq)
QUALIFY message_seq = max(message_seq) OVER (PARTITION BY run_id, ban)
