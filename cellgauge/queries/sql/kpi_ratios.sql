-- uses: portfolio_report
SELECT campaign, target_name, responder, period_name,
       cancelations / segment_responder_size AS cancelation_rate,
       new_activations / segment_responder_size AS activation_rate,
       reactivations / segment_responder_size AS reactivation_rate,
       total_boxes_ordered / segment_responder_size AS avg_boxes_ordered,
       gov::DOUBLE / nullif(total_boxes_ordered, 0) AS aov,
       desserts_ordered / nullif(total_boxes_ordered, 0) AS dessert_take_rate,
       redeemed_offer_discount / segment_responder_size AS pct_redeemed,
       total_active_at_end / segment_responder_size AS pct_active_at_end,
       total_ordered_week_4 / segment_responder_size AS pct_ordered_week_4,
       num_boxes_first_4_weeks / segment_responder_size AS avg_num_boxes_first_4_weeks
FROM portfolio_report
