-- uses: user_metrics label_responders campaign_periods
SELECT campaign, target_name, responder, period_name, start_date, end_date,
       count(*) AS segment_responder_size,
       count(*) FILTER (canceled) AS cancelations,
       count(*) FILTER (activated) AS new_activations,
       count(*) FILTER (reactivated) AS reactivations,
       sum(total_boxes_ordered)::BIGINT AS total_boxes_ordered,
       sum(gov)::DECIMAL(28, 2) AS gov,
       sum(desserts_ordered)::BIGINT AS desserts_ordered,
       count(*) FILTER (offer_redeemed) AS redeemed_offer_discount,
       count(*) FILTER (m.active_at_end) AS total_active_at_end,
       count(*) FILTER (upgraded) AS total_upgrades,
       count(*) FILTER (downgraded) AS total_downgrades,
       count(*) FILTER (gift_card_purchase) AS gift_cards_purchased,
       count(*) FILTER (ordered_week_4) AS total_ordered_week_4,
       sum(num_boxes_first_4_weeks)::BIGINT AS num_boxes_first_4_weeks,
       count(*) FILTER (used_the_app) AS total_using_the_app,
       sum(num_referrals_sent)::BIGINT AS num_referrals_sent
FROM user_metrics m
JOIN label_responders USING (campaign, target_name, user_id)
JOIN campaign_periods USING (campaign, period_name)
GROUP BY ALL
