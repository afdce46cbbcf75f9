-- uses: accepted_events
WITH pauses AS (
    SELECT *, client_timestamp - lag(client_timestamp) OVER (PARTITION BY external_user_id ORDER BY client_timestamp)
               AS pause
    FROM accepted_events
    WHERE platform IN ('ios', 'android') AND external_user_id IS NOT NULL
),
numbered AS (
    SELECT *, sum(IF(pause > INTERVAL 30 MINUTE, 1, 0))
                  OVER (PARTITION BY external_user_id ORDER BY client_timestamp) AS visit
    FROM pauses
)
SELECT external_user_id, min(client_timestamp) AS session_start, max(client_timestamp) AS session_end,
       count(DISTINCT message_id) AS messages
FROM numbered
GROUP BY external_user_id, visit
