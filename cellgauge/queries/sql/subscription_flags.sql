-- uses: member_periods dated_changes
SELECT campaign, m.user_id, period_name, count(*) FILTER (change_type = 0) > 0 AS activated,
       count(*) FILTER (change_type = 1) > 0 AS reactivated, count(*) FILTER (change_type = 2) > 0 AS canceled
FROM member_periods m LEFT JOIN dated_changes c ON c.user_id = m.user_id AND day BETWEEN start_date AND end_date
GROUP BY ALL
