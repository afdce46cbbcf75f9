-- uses: member_periods readable_plan_changes
SELECT campaign, m.user_id, period_name,
       count(*) FILTER (growth > 0) > 0 AS upgraded, count(*) FILTER (growth < 0) > 0 AS downgraded
FROM member_periods m
LEFT JOIN readable_plan_changes e ON e.user_id = m.user_id
    AND timezone('America/New_York', timezone('UTC', client_timestamp))::DATE BETWEEN start_date AND end_date
GROUP BY ALL
