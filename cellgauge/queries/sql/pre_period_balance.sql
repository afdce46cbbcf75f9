-- uses: compared_users member_baselines
WITH measures AS (
    SELECT campaign, user_id, unnest(['lifetime_boxes', 'boxes_56d', 'gov_56d', 'active_before']) AS measure,
           unnest([lifetime_boxes, boxes_56d, gov_56d, active_before::INT])::DOUBLE AS x
    FROM member_baselines
)
SELECT campaign, target_name, measure, avg(x) FILTER (tested) AS test_mean, avg(x) FILTER (NOT tested) AS control_mean,
       (test_mean - control_mean)
           / nullif(sqrt((var_samp(x) FILTER (tested) + var_samp(x) FILTER (NOT tested)) / 2), 0) AS std_difference
FROM compared_users JOIN measures USING (campaign, user_id)
GROUP BY campaign, target_name, measure
HAVING count(DISTINCT tested) = 2
