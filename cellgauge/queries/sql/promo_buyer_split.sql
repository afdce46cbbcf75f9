-- uses: campaign_members box_order_metrics promo_orders
SELECT campaign, target_name, p.total_boxes_ordered > 0 AS promo_buyer, period_name, count(*) AS members,
       sum(b.total_boxes_ordered)::BIGINT AS total_boxes_ordered, sum(b.gov)::DECIMAL(28, 2) AS gov
FROM campaign_members JOIN box_order_metrics b USING (campaign, user_id) JOIN promo_orders p USING (campaign, user_id)
GROUP BY ALL
