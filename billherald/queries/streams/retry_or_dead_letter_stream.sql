-- uses: last_used_answers
SELECT transaction_id, if(result = 'PENDING', 'RETRY', 'DEAD_LETTER') AS destination,
    CASE result WHEN 'REJECTED' THEN 'PERMANENT' WHEN 'EXHAUSTED' THEN 'EXHAUSTED' END AS reason,
    place AS attempts, http_status AS last_status
FROM last_used_answers
WHERE result <> 'DELIVERED'
