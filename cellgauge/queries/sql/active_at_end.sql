-- uses: member_periods dated_changes
WITH latest AS (
    SELECT campaign, m.user_id, period_name, max(created_at) AS created_at
    FROM member_periods m LEFT JOIN dated_changes c ON c.user_id = m.user_id AND day <= end_date
    GROUP BY ALL
)
SELECT campaign, user_id, period_name, created_at AS last_change_at,
       count(*) FILTER (leaves_active) > 0 AS active_at_end
FROM latest LEFT JOIN dated_changes USING (user_id, created_at)
GROUP BY ALL
