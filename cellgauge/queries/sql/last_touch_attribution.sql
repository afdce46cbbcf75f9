-- uses: campaign_members campaign_periods qualifying_boxes
WITH touches AS (
    SELECT campaign, gov, count(*) OVER (PARTITION BY box) AS campaigns,
           row_number() OVER (PARTITION BY box ORDER BY start_date DESC, campaign) = 1 AS is_last
    FROM (SELECT DISTINCT campaign, user_id FROM campaign_members WHERE test_group = 'Test')
    JOIN campaign_periods USING (campaign)
    JOIN (SELECT *, row_number() OVER () AS box FROM qualifying_boxes) USING (user_id)
    WHERE period_name = 'promo_period' AND delivery_date BETWEEN start_date AND end_date
)
SELECT campaign, count(*) AS touched_boxes, sum(gov)::DECIMAL(28, 2) AS touched_gov,
       count(*) FILTER (is_last) AS last_touch_boxes,
       coalesce(sum(gov) FILTER (is_last), 0)::DECIMAL(28, 2) AS last_touch_gov,
       sum(gov::DOUBLE / campaigns) AS shared_gov
FROM touches
GROUP BY ALL
