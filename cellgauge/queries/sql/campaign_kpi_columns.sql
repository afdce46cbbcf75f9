WITH first_rows AS (SELECT * FROM campaign_templates WHERE row_no = 1),
switches AS (
    SELECT campaign, unnest(range(24)) AS place,
           unnest(['cancelations', 'cancelation_rate', 'new_activations', 'activation_rate', 'reactivations',
                   'reactivation_rate', 'total_boxes_ordered', 'avg_boxes_ordered', 'gov', 'aov', 'desserts_ordered',
                   'dessert_take_rate', 'redeemed_offer_discount', 'pct_redeemed', 'total_active_at_end',
                   'pct_active_at_end', 'total_upgrades', 'total_downgrades', 'gift_cards_purchased',
                   'total_ordered_week_4', 'pct_ordered_week_4', 'avg_num_boxes_first_4_weeks', 'total_using_the_app',
                   'num_referrals_sent']) AS kpi,
           unnest([cancelations, cancelation_rate, new_activations, activation_rate, reactivations,
                   reactivation_rate, total_boxes_ordered, avg_boxes_ordered, gov, aov, desserts_ordered,
                   dessert_take_rate, redeemed_offer_discount, pct_redeemed, total_active_at_end,
                   pct_active_at_end, total_upgrades, total_downgrades, gift_cards_purchased,
                   total_ordered_week_4, pct_ordered_week_4, avg_num_boxes_first_4_weeks, total_using_the_app,
                   num_referrals_sent]) AS setting
    FROM first_rows
),
box_items AS (
    SELECT campaign, generate_subscripts(string_split(ordered_nth_box, ','), 1) AS place,
           ltrim(trim(unnest(string_split(ordered_nth_box, ',')), ' '), '0') AS n
    FROM first_rows
),
chosen AS (
    SELECT campaign, 1 AS section, place, kpi FROM switches WHERE upper(trim(setting, ' ')) IN ('TRUE', '1')
    UNION ALL
    SELECT campaign, 2, min(place),
           'ordered_' || n || CASE n WHEN '1' THEN 'st' WHEN '2' THEN 'nd' WHEN '3' THEN 'rd' ELSE 'th' END || '_box'
    FROM box_items WHERE regexp_full_match(n, '[0-9]+') GROUP BY campaign, n
    UNION ALL
    SELECT campaign, 3, 0, 'ordered_ds_' || ltrim(trim(ordered_ds, ' '), '0')
    FROM first_rows WHERE regexp_full_match(trim(ordered_ds, ' '), '0*[1-9][0-9]*')
)
SELECT campaign, row_number() OVER (PARTITION BY campaign ORDER BY section, place)::INT AS kpi_no, kpi FROM chosen
