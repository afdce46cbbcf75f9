-- uses: campaign_members
WITH people AS (
    SELECT *, count(*) OVER (PARTITION BY campaign) AS size
    FROM (SELECT DISTINCT campaign, user_id FROM campaign_members)
)
SELECT a.campaign AS campaign_a, b.campaign AS campaign_b, a.size AS users_a, b.size AS users_b,
       count(*) AS shared_users,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM people a JOIN people b ON a.user_id = b.user_id AND a.campaign < b.campaign
GROUP BY 1, 2, 3, 4
