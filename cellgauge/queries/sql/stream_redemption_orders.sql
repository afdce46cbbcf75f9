-- uses: qualifying_boxes
SELECT DISTINCT user_id, offer_campaign_name, offer_redeemed_at, delivery_date,
       (delivery_date - timezone('America/New_York', timezone('UTC', offer_redeemed_at))::DATE)::INT AS days_to_delivery
FROM offers JOIN qualifying_boxes ON user_id = internal_user_id
WHERE offer_campaign_name IS NOT NULL AND days_to_delivery BETWEEN 0 AND 14
