-- Status changes that have a user and a time, with their business day.
SELECT user_id, created_at, change_type, coalesce(change_type IN (0, 1, 4), false) AS leaves_active,
       timezone('America/New_York', timezone('UTC', created_at))::DATE AS day
FROM status_changes
WHERE user_id IS NOT NULL AND created_at IS NOT NULL
