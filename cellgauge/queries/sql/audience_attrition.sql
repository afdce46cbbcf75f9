-- uses: campaign_cells
WITH listed AS (
    SELECT campaign, target_name, count(*) AS all_rows, count(*) - count(user_id) AS nameless,
           count(DISTINCT user_id) AS people,
           count(DISTINCT user_id) FILTER (internal_user_id IS NULL) AS strangers
    FROM audiences LEFT JOIN (SELECT DISTINCT internal_user_id FROM users) ON internal_user_id = user_id
    GROUP BY ALL
)
SELECT campaign, target_name, c.campaign IS NOT NULL AS in_template, coalesce(all_rows, 0) AS list_rows,
       coalesce(nameless, 0) AS rows_without_user, coalesce(all_rows - nameless - people, 0) AS repeated_rows,
       coalesce(people, 0) AS distinct_users, coalesce(strangers, 0) AS unknown_users
FROM listed FULL JOIN campaign_cells c USING (campaign, target_name)
