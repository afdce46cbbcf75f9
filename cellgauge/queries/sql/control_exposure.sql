-- uses: campaign_members campaign_periods
WITH promo AS (FROM campaign_members JOIN campaign_periods USING (campaign) WHERE period_name = 'promo_period'),
exposure AS (
    SELECT c.campaign, c.target_name, c.user_id, count(DISTINCT t.campaign) AS exposures
    FROM promo c
    LEFT JOIN (FROM promo WHERE test_group = 'Test' AND start_date <= end_date) t
        ON t.user_id = c.user_id AND t.campaign <> c.campaign
        AND t.start_date <= c.end_date AND c.start_date <= t.end_date AND c.start_date <= c.end_date
    WHERE c.test_group = 'Control'
    GROUP BY ALL
)
SELECT campaign, target_name, count(*) AS members, count(*) FILTER (exposures > 0) AS exposed_members,
       avg((exposures > 0)::INT) AS exposed_share, max(exposures) AS most_exposures
FROM exposure
GROUP BY ALL
