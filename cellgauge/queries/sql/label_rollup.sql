-- uses: campaign_members promo_orders
WITH placed AS (
    SELECT campaign, user_id, test_group, segment_group, offer_group,
           concat_ws(',', CASE WHEN grouping(test_group) = 0 THEN 'test_group' END,
                     CASE WHEN grouping(segment_group) = 0 THEN 'segment_group' END,
                     CASE WHEN grouping(offer_group) = 0 THEN 'offer_group' END) AS subset
    FROM campaign_members
    GROUP BY campaign, user_id, CUBE (test_group, segment_group, offer_group)
)
SELECT campaign, coalesce(nullif(subset, ''), 'all') AS grouped_by, test_group, segment_group, offer_group,
       count(*) AS members, count(*) FILTER (total_boxes_ordered > 0) AS buyers,
       sum(total_boxes_ordered)::BIGINT AS total_boxes_ordered, sum(gov)::DECIMAL(28, 2) AS gov
FROM placed JOIN promo_orders USING (campaign, user_id)
GROUP BY ALL
