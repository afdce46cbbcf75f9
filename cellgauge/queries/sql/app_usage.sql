-- uses: member_periods
WITH app_events AS (
    SELECT internal_user_id, client_timestamp FROM track_events JOIN users ON external_id = external_user_id
    WHERE platform IN ('ios', 'android')
)
SELECT campaign, user_id, period_name, count(client_timestamp) > 0 AS used_the_app
FROM member_periods
LEFT JOIN app_events ON internal_user_id = user_id
    AND client_timestamp BETWEEN start_date::TIMESTAMP AND end_date::TIMESTAMP
GROUP BY ALL
