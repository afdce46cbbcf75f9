-- uses: campaign_members plan_changes app_usage
SELECT campaign, target_name, period_name, count(*) FILTER (upgraded) AS total_upgrades,
       count(*) FILTER (downgraded) AS total_downgrades, count(*) FILTER (used_the_app) AS total_using_the_app
FROM campaign_members JOIN plan_changes USING (campaign, user_id) JOIN app_usage USING (campaign, user_id, period_name)
GROUP BY ALL
