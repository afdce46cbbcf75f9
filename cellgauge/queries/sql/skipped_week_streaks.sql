-- uses: qualifying_boxes dated_changes
WITH weeks AS (
    SELECT user_id, week, min(delivery_date) AS first_box, lag(week) OVER in_time AS week_before,
           lag(max(delivery_date)) OVER in_time AS box_before
    FROM qualifying_boxes
    GROUP BY user_id, week
    WINDOW in_time AS (PARTITION BY user_id ORDER BY week)
)
SELECT user_id, week_before + 7 AS first_skipped_week, ((week - week_before) // 7 - 1)::INT AS skipped_weeks,
       EXISTS (FROM dated_changes c
               WHERE c.user_id = w.user_id AND change_type = 2 AND day BETWEEN box_before AND first_box)
                          AS canceled_between
FROM weeks w
WHERE week - week_before >= 21
