-- uses: campaign_members
SELECT campaign, user_id, count(*) AS cell_count, list(target_name ORDER BY target_name) AS target_names,
       count(DISTINCT test_group) FILTER (test_group IN ('Test', 'Control')) = 2 AS in_test_and_control
FROM campaign_members
GROUP BY ALL
HAVING count(*) > 1
