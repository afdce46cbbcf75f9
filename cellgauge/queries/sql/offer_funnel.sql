-- uses: qualifying_boxes
WITH holders AS (
    SELECT offer_campaign_name, discount_name, internal_user_id,
           timezone('America/New_York', timezone('UTC', min(offer_redeemed_at)))::DATE AS day_0
    FROM offers WHERE internal_user_id IS NOT NULL GROUP BY ALL
),
followed AS (
    SELECT *,
           EXISTS (FROM qualifying_boxes WHERE user_id = internal_user_id AND delivery_date - day_0 BETWEEN 0 AND 14)
                      AS soon,
           EXISTS (FROM qualifying_boxes WHERE user_id = internal_user_id AND delivery_date - day_0 BETWEEN 15 AND 56)
                      AS later
    FROM holders
)
SELECT offer_campaign_name, discount_name, count(*) AS offered_users, count(day_0) AS redeemed_users,
       count(*) FILTER (soon) AS ordered_users, count(*) FILTER (soon AND later) AS repeat_users
FROM followed
GROUP BY ALL
