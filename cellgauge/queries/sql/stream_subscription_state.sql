-- uses: dated_changes
SELECT user_id, last(leaves_active ORDER BY created_at, leaves_active) AS is_active, max(created_at) AS last_change_at,
       min(created_at) FILTER (change_type = 0) AS first_activated_at,
       max(created_at) FILTER (change_type = 2) AS last_canceled_at
FROM dated_changes
GROUP BY ALL
