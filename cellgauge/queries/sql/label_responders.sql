-- uses: user_metrics responder_actions kept_dates counted_boxes
WITH tested AS (
    SELECT *,
           CASE regexp_extract(action, '^[a-z_4]+')
               WHEN 'total_boxes_ordered' THEN total_boxes_ordered WHEN 'gov' THEN gov
               WHEN 'desserts_ordered' THEN desserts_ordered WHEN 'num_boxes_first_4_weeks' THEN num_boxes_first_4_weeks
               WHEN 'num_referrals_sent' THEN num_referrals_sent
           END - TRY_CAST(regexp_extract(action, '[0-9.]+$') AS DECIMAL(28, 8)) AS excess,
           regexp_extract(action, '[1-9][0-9]*') AS n
    FROM user_metrics JOIN responder_actions USING (campaign)
    WHERE period_name = 'promo_period' AND form IS NOT NULL
)
SELECT campaign, target_name, user_id,
       CASE form
           WHEN 'everyone' THEN true
           WHEN 'flag' THEN CASE action
               WHEN 'activated' THEN activated WHEN 'reactivated' THEN reactivated WHEN 'canceled' THEN canceled
               WHEN 'active_at_end' THEN t.active_at_end WHEN 'ordered_week_4' THEN ordered_week_4
               WHEN 'upgraded' THEN upgraded WHEN 'downgraded' THEN downgraded
               WHEN 'gift_card_purchase' THEN gift_card_purchase WHEN 'used_the_app' THEN used_the_app
               WHEN 'sent_referral' THEN sent_referral WHEN 'offer_redeemed' THEN offer_redeemed END
           WHEN 'comparison' THEN contains(action, CASE WHEN excess > 0 THEN '>' WHEN excess < 0 THEN '<' ELSE '=' END)
           WHEN 'nth_box' THEN EXISTS (
               SELECT 1 FROM counted_boxes b
               WHERE b.campaign = t.campaign AND b.user_id = t.user_id AND b.period_name = t.period_name
                 AND b.nth_delivery::VARCHAR = t.n)
           ELSE EXISTS (
               SELECT 1 FROM kept_dates k
               WHERE k.campaign = t.campaign AND k.user_id = t.user_id AND k.period_name = t.period_name
                 AND k.delivery_schedule_name = t.n)
       END AS responder
FROM tested t
