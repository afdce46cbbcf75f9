-- uses: campaign_members box_order_metrics
SELECT campaign, target_name, period_name, count(*) FILTER (total_boxes_ordered > 0) AS buyers,
       sum(total_boxes_ordered)::BIGINT AS total_boxes_ordered, sum(gov)::DECIMAL(28, 2) AS gov,
       sum(desserts_ordered)::BIGINT AS desserts_ordered
FROM campaign_members JOIN box_order_metrics USING (campaign, user_id)
GROUP BY ALL
