-- uses: campaign_cells
SELECT DISTINCT c.campaign, c.target_name, a.user_id, c.* EXCLUDE (campaign, target_name)
FROM campaign_cells c
JOIN audiences a ON a.campaign = c.campaign AND a.target_name = c.target_name
WHERE a.user_id IS NOT NULL
