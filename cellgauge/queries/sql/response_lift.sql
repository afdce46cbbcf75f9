-- uses: compared_users label_responders
SELECT campaign, target_name, n1 AS test_users, n2 AS control_users, p1 AS test_rate, p2 AS control_rate,
       p1 - p2 AS lift,
       CASE WHEN p > 0 AND p < 1 THEN (p1 - p2) / sqrt(p * (1 - p) * (1 / n1 + 1 / n2)) END AS z_score,
       1.96 * sqrt(p1 * (1 - p1) / n1 + p2 * (1 - p2) / n2) AS margin_95
FROM (
    SELECT campaign, target_name, count(*) FILTER (tested) AS n1, count(*) FILTER (NOT tested) AS n2,
           avg(responder::INT) FILTER (tested) AS p1, avg(responder::INT) FILTER (NOT tested) AS p2,
           avg(responder::INT) AS p
    FROM compared_users JOIN (SELECT campaign, user_id, responder FROM label_responders) USING (campaign, user_id)
    GROUP BY ALL
)
WHERE n1 > 0 AND n2 > 0
