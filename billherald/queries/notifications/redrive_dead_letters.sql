-- All letters go at one instant, so of an account's items the first one that gets through holds back the later ones.
-- uses: sent_messages, added_history, classed_attempts
WITH next_answers AS (
    SELECT transaction_id, coalesce(min(place) FILTER (class <> 'retryable'), max(place)) AS last_place
    FROM classed_attempts WHERE place BETWEEN 6 AND 10 GROUP BY transaction_id
),
letters AS (
    SELECT m.*, if(m.result = 'EXHAUSTED', coalesce(last_place, 5), attempts) AS attempts_if_sent,
        CASE
            WHEN m.result = 'REJECTED' OR class = 'permanent' THEN 'REJECTED' WHEN class = 'success' THEN 'DELIVERED'
            WHEN last_place = 10 THEN 'EXHAUSTED' ELSE 'PENDING'
        END AS result_if_sent,
        EXISTS (
            FROM (FROM contact_history UNION ALL BY NAME FROM added_history) h
            WHERE h.campaign_id = m.campaign_id AND h.ban_hash = m.ban_hash AND h.status = 'CONTACTED'
                AND h.contact_ts BETWEEN TIMESTAMPTZ '2026-08-08 00:00:00Z' AND TIMESTAMPTZ '2026-09-07 00:00:00Z'
                AND coalesce(h.transaction_id, '') NOT IN (m.idempotency_key || '-email', m.idempotency_key || '-sms')
        ) AS reached
    FROM sent_messages m
    LEFT JOIN next_answers USING (transaction_id)
    LEFT JOIN classed_attempts a ON a.transaction_id = m.transaction_id AND a.place = last_place
    WHERE m.result IN ('REJECTED', 'EXHAUSTED')
),
judged AS (
    SELECT *, result = 'EXHAUSTED' AND campaign_id = 'PENDING_CREDITS' AND (reached OR coalesce(
        min(message_seq) FILTER (NOT reached AND result_if_sent = 'DELIVERED') OVER account < message_seq, false
    )) AS held
    FROM letters WINDOW account AS (PARTITION BY campaign_id, ban_hash)
)
SELECT j.transaction_id, campaign_id, j.moc, j.result AS dead_reason, dead.response_text AS dead_response,
    if(held, 'SUPPRESSED', result_if_sent) AS result, latest.place AS attempts, latest.http_status AS last_status,
    latest.response_text AS last_response
FROM judged j
JOIN classed_attempts dead ON dead.transaction_id = j.transaction_id AND dead.place = j.attempts
JOIN classed_attempts latest
    ON latest.transaction_id = j.transaction_id AND latest.place = if(held, j.attempts, attempts_if_sent)
