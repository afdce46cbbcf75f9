WITH owned AS (
    SELECT CASE WHEN platform = 'web' THEN user_id WHEN platform IN ('ios', 'android') THEN account END AS person,
           message_id, platform, event, client_timestamp
    FROM track_events
    LEFT JOIN (SELECT external_id, min(internal_user_id) AS account FROM users GROUP BY ALL)
        ON external_id = external_user_id
    WHERE person IS NOT NULL AND client_timestamp IS NOT NULL
),
pauses AS (
    SELECT *, client_timestamp - lag(client_timestamp) OVER (PARTITION BY person ORDER BY client_timestamp) AS pause
    FROM owned
),
numbered AS (
    SELECT *, sum(IF(pause > INTERVAL 30 MINUTE, 1, 0)) OVER (PARTITION BY person ORDER BY client_timestamp) AS visit
    FROM pauses
)
SELECT person AS user_id, min(client_timestamp) AS session_start, max(client_timestamp) AS session_end,
       count(DISTINCT message_id) AS messages, count(DISTINCT platform)::INT AS platforms,
       count(*) FILTER (event = 'Checkout Started') > 0 AS reached_checkout
FROM numbered
GROUP BY person, visit
