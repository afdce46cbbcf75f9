-- The first template row of each target.
SELECT campaign, target_name, test_group, segment_group, offer_group, creative_template_name, population_name,
       offer_campaign_name, discount_name, message_offer
FROM campaign_templates
WHERE target_name IS NOT NULL
QUALIFY row_no = min(row_no) OVER (PARTITION BY campaign, target_name)
