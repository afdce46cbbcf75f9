-- uses: offer_redemption subscription_flags active_at_end box_order_metrics first_four_weeks
-- uses: plan_changes gift_card_buyers app_usage referrals_sent
SELECT campaign, target_name, user_id, period_name, activated, reactivated, canceled, a.active_at_end,
       total_boxes_ordered, gov, desserts_ordered, num_boxes_first_4_weeks, ordered_week_4, upgraded, downgraded,
       gift_card_purchase, used_the_app, num_referrals_sent, sent_referral, offer_redeemed
FROM offer_redemption
JOIN first_four_weeks USING (campaign, user_id)
JOIN subscription_flags USING (campaign, user_id)
JOIN active_at_end a USING (campaign, user_id, period_name)
JOIN box_order_metrics USING (campaign, user_id, period_name)
JOIN plan_changes USING (campaign, user_id, period_name)
JOIN gift_card_buyers USING (campaign, user_id, period_name)
JOIN app_usage USING (campaign, user_id, period_name)
JOIN referrals_sent USING (campaign, user_id, period_name)
