-- uses: campaign_cells campaign_members
-- For each test cell: its own users and those of its control, leaving out users who are in several cells.
SELECT t.campaign, t.target_name, m.user_id, m.test_group = 'Test' AS tested
FROM campaign_cells t
JOIN (FROM campaign_members QUALIFY count(*) OVER (PARTITION BY campaign, user_id) = 1) m ON m.campaign = t.campaign
WHERE t.test_group = 'Test'
  AND (m.target_name = t.target_name
       OR m.test_group = 'Control' AND m.segment_group IS NOT DISTINCT FROM t.segment_group)
