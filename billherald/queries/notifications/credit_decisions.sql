-- Whether each accepted pending-credit item is suppressed, found by walking each account's items in order.
-- uses: item_results, flag_suppressed_work
WITH RECURSIVE queue AS (
    SELECT *, row_number() OVER (PARTITION BY ban_hash ORDER BY message_seq) AS place
    FROM item_results JOIN flag_suppressed_work USING (message_seq)
    WHERE verdict = 'ACCEPTED' AND campaign_id = 'PENDING_CREDITS'
),
walk AS (
    SELECT DISTINCT ban_hash, 0::BIGINT AS place, false AS held, NULL::TIMESTAMPTZ AS reached_ts FROM queue
    UNION ALL
    SELECT q.ban_hash, q.place,
        q.suppressed OR coalesce(w.reached_ts >= q.enqueued_ts - INTERVAL 720 HOURS, false) AS now_held,
        if(NOT now_held AND q.delivered_count > 0, q.enqueued_ts, w.reached_ts)
    FROM walk w JOIN queue q ON q.ban_hash = w.ban_hash AND q.place = w.place + 1
)
SELECT message_seq, idempotency_key, ban_hash, campaign_id, enqueued_ts, held FROM queue JOIN walk
    USING (ban_hash, place)
