-- Each user's first activation.
SELECT user_id, min(created_at) AS activated_at FROM status_changes
WHERE change_type = 0 AND user_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY ALL
