-- uses: box_order_metrics
-- Each member's boxes and order value in the promo period.
SELECT campaign, user_id, total_boxes_ordered, gov FROM box_order_metrics WHERE period_name = 'promo_period'
