-- Each campaign's responder action, and its form if it is valid.
SELECT campaign, action,
       CASE WHEN action IN ('true', '1') THEN 'everyone'
            WHEN action IN ('activated', 'reactivated', 'canceled', 'active_at_end', 'ordered_week_4', 'upgraded',
                            'downgraded', 'gift_card_purchase', 'used_the_app', 'sent_referral', 'offer_redeemed')
                THEN 'flag'
            WHEN regexp_full_match(action, '(total_boxes_ordered|gov|desserts_ordered|num_boxes_first_4_weeks'
                                           || '|num_referrals_sent) *(>=|>|<=|<|=|<>) *[0-9]+(\.[0-9]+)?')
                THEN 'comparison'
            WHEN regexp_full_match(action, 'ordered_0*[1-9][0-9]*(st|nd|rd|th)_box') THEN 'nth_box'
            WHEN regexp_full_match(action, 'ordered_ds_0*[1-9][0-9]*') THEN 'schedule' END AS form
FROM (SELECT campaign, lower(trim(responder_action, ' ')) AS action FROM campaign_templates WHERE row_no = 1)
