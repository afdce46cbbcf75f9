-- uses: campaign_cells
WITH datasets AS (
    SELECT campaign, trim(campaign_name, ' ') || '/' || lower(trim(campaign_short_name, ' ')) || '.csv' AS dataset
    FROM campaign_templates
    WHERE row_no = 1 AND trim(campaign_name, ' ') <> '' AND trim(campaign_short_name, ' ') <> ''
)
SELECT dataset, nullif(test_group, '') AS test_group, nullif(segment_group, '') AS segment_group,
       nullif(offer_group, '') AS offer_group, nullif(target_name, '') AS target_name,
       nullif(creative_template_name, '') AS creative_template_name, nullif(population_name, '') AS population_name,
       nullif(offer_campaign_name, '') AS offer_campaign_name, nullif(discount_name, '') AS discount_name,
       nullif(message_offer, '') AS message_offer, user_id, prospect_id, nullif(external_id, '') AS external_id,
       nullif(email, '') AS email
FROM audiences JOIN campaign_cells USING (campaign, target_name) JOIN datasets USING (campaign)
