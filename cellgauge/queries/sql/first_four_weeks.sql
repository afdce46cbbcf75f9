-- uses: member_periods kept_dates
WITH days AS (
    SELECT DISTINCT campaign, user_id, delivery_date, delivery_date - dayofweek(delivery_date)::INT AS week
    FROM kept_dates
),
offsets AS (SELECT *, (week - min(week) OVER (PARTITION BY campaign, user_id)) // 7 AS weeks FROM days)
SELECT campaign, user_id, min(delivery_date) AS first_delivery_date,
       count(*) FILTER (weeks <= 3) AS num_boxes_first_4_weeks, count(*) FILTER (weeks = 3) > 0 AS ordered_week_4
FROM (SELECT DISTINCT campaign, user_id FROM member_periods) LEFT JOIN offsets USING (campaign, user_id)
GROUP BY ALL
