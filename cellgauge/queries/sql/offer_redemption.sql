-- uses: campaign_cells campaign_members
WITH routes AS (
    SELECT campaign, CASE WHEN count(offer_campaign_name) > 0 THEN 'offer'
                          WHEN count(discount_name) > 0 THEN 'discount' ELSE 'none' END AS route
    FROM campaign_cells GROUP BY campaign
)
SELECT campaign, target_name, m.user_id, route,
       CASE route
           WHEN 'offer' THEN EXISTS (
               SELECT 1 FROM offers o
               WHERE o.internal_user_id = m.user_id AND o.offer_campaign_name = m.offer_campaign_name
                 AND o.discount_name = m.discount_name AND o.offer_redeemed_at IS NOT NULL)
           WHEN 'discount' THEN EXISTS (
               SELECT 1 FROM user_discounts g
               JOIN discount_redemptions r ON r.discount_or_promo_id = g.id AND r.internal_user_id = g.user_id
               WHERE g.user_id = m.user_id AND g.discount_name = m.discount_name)
           ELSE false END AS offer_redeemed
FROM campaign_members m JOIN routes USING (campaign)
