WITH RECURSIVE queue AS (
    SELECT message_seq, campaign_id, enqueued_ts,
        regexp_replace(ban, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS account,
        row_number() OVER (PARTITION BY campaign_id, account ORDER BY message_seq) AS place
    FROM work_items
    WHERE manual_run IS NOT TRUE AND account <> ''
),
walk AS (
    SELECT message_seq, campaign_id, account, place, message_seq AS release_seq, enqueued_ts AS release_ts
    FROM queue
    WHERE place = 1
    UNION ALL
    SELECT q.message_seq, q.campaign_id, q.account, q.place,
        if(w.release_ts >= q.enqueued_ts - INTERVAL 720 HOURS, w.release_seq, q.message_seq),
        if(w.release_ts >= q.enqueued_ts - INTERVAL 720 HOURS, w.release_ts, q.enqueued_ts)
    FROM walk w JOIN queue q ON q.campaign_id = w.campaign_id AND q.account = w.account AND q.place = w.place + 1
)
SELECT message_seq, campaign_id, release_seq = message_seq AS released, nullif(release_seq, message_seq) AS blocked_by
FROM walk
