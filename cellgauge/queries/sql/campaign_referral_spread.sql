-- uses: campaign_members campaign_runs delivered_invites
WITH RECURSIVE edges AS (
    SELECT DISTINCT campaign, referrer_id, user_id
    FROM delivered_invites
    JOIN campaign_runs ON timezone('America/New_York', timezone('UTC', sent_at))::DATE BETWEEN start_date AND end_date
),
reached (campaign, user_id, hop) USING KEY (campaign, user_id) AS (
    SELECT DISTINCT campaign, user_id, 0
    FROM campaign_members JOIN campaign_runs USING (campaign) WHERE test_group = 'Test'
    UNION ALL
    SELECT DISTINCT e.campaign, e.user_id, r.hop + 1
    FROM reached r
    JOIN edges e ON e.campaign = r.campaign AND e.referrer_id = r.user_id
    ANTI JOIN recurring.reached seen ON seen.campaign = e.campaign AND seen.user_id = e.user_id
)
SELECT campaign, hop, count(*) AS users_reached, count(test_group) AS control_members
FROM reached
LEFT JOIN (SELECT DISTINCT campaign, user_id, test_group FROM campaign_members WHERE test_group = 'Control')
    USING (campaign, user_id)
GROUP BY ALL
