-- uses: campaign_members promo_orders
SELECT campaign, target_name,
       row_number() OVER (PARTITION BY campaign, target_name ORDER BY gov DESC, user_id)::INT AS spend_rank, user_id,
       gov,
       gov::DOUBLE / sum(gov) OVER (PARTITION BY campaign, target_name) AS share_of_cell
FROM campaign_members JOIN promo_orders USING (campaign, user_id)
WHERE gov > 0
QUALIFY spend_rank <= 10
