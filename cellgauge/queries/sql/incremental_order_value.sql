-- uses: compared_users box_order_metrics
SELECT campaign, target_name, period_name, n1 AS test_users, n2 AS control_users, m1 AS test_mean, m2 AS control_mean,
       m1 - m2 AS lift_per_user, (m1 - m2) * n1 AS incremental_gov, sqrt(v1 / n1 + v2 / n2) AS std_error
FROM (
    SELECT campaign, target_name, period_name, count(*) FILTER (tested) AS n1, count(*) FILTER (NOT tested) AS n2,
           avg(gov::DOUBLE) FILTER (tested) AS m1, avg(gov::DOUBLE) FILTER (NOT tested) AS m2,
           var_samp(gov) FILTER (tested) AS v1, var_samp(gov) FILTER (NOT tested) AS v2
    FROM compared_users JOIN box_order_metrics USING (campaign, user_id)
    GROUP BY ALL
)
WHERE n1 > 0 AND n2 > 0
