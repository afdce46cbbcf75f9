-- uses: campaign_members box_order_metrics subscription_flags active_at_end
WITH totals AS (
    SELECT campaign, target_name, period_name, count(*) AS members, sum(total_boxes_ordered)::BIGINT AS boxes,
           sum(gov)::DECIMAL(28, 2) AS gov, count(*) FILTER (canceled) AS canceled,
           count(*) FILTER (a.active_at_end) AS active
    FROM campaign_members
    JOIN box_order_metrics USING (campaign, user_id)
    JOIN subscription_flags USING (campaign, user_id, period_name)
    JOIN active_at_end a USING (campaign, user_id, period_name)
    GROUP BY ALL
)
SELECT campaign, target_name, p.members,
       p.boxes AS promo_period_total_boxes_ordered, p.gov AS promo_period_gov,
       p.canceled AS promo_period_cancelations, p.active AS promo_period_total_active_at_end,
       q.boxes AS post_promo_period_total_boxes_ordered, q.gov AS post_promo_period_gov,
       q.canceled AS post_promo_period_cancelations, q.active AS post_promo_period_total_active_at_end,
       l.boxes AS long_term_total_boxes_ordered, l.gov AS long_term_gov,
       l.canceled AS long_term_cancelations, l.active AS long_term_total_active_at_end
FROM (FROM totals WHERE period_name = 'promo_period') p
LEFT JOIN (FROM totals WHERE period_name = 'post_promo_period') q USING (campaign, target_name)
LEFT JOIN (FROM totals WHERE period_name = 'long_term') l USING (campaign, target_name)
