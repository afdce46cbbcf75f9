-- uses: qualifying_boxes
WITH cohorts AS (
    SELECT user_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_users
    FROM qualifying_boxes GROUP BY user_id
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS week_offset, cohort_users,
       count(DISTINCT user_id) AS ordering_users,
       ordering_users / cohort_users AS retention, sum(gov)::DECIMAL(28, 2) AS gov
FROM qualifying_boxes JOIN cohorts USING (user_id)
GROUP BY 1, 2, 3
