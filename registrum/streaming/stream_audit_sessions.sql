WITH entry AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts, event_id) + INTERVAL 30 MINUTE
        AS gap
    FROM (SELECT DISTINCT event_id, user_id, ts FROM events)
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (gap) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS session_no
    FROM entry
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS entry_count
FROM numbered
GROUP BY user_id, session_no
