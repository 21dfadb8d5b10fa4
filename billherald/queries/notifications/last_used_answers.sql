-- Each message's answer that ended it, or else the last of its first five.
-- uses: classed_attempts
SELECT *,
    CASE
        WHEN class = 'success' THEN 'DELIVERED' WHEN class = 'permanent' THEN 'REJECTED'
        WHEN place = 5 THEN 'EXHAUSTED' ELSE 'PENDING'
    END AS result
FROM classed_attempts
WHERE place <= 5
WINDOW message AS (PARTITION BY transaction_id)
QUALIFY place = coalesce(min(place) FILTER (class <> 'retryable') OVER message, max(place) OVER message)
