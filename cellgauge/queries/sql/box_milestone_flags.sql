-- uses: kept_dates counted_boxes campaign_kpi_columns
SELECT campaign, user_id, period_name, kpi FROM counted_boxes JOIN campaign_kpi_columns USING (campaign)
WHERE regexp_extract(kpi, '^ordered_([0-9]+).._box$', 1) = nth_delivery::VARCHAR
UNION
SELECT campaign, user_id, period_name, kpi FROM kept_dates JOIN campaign_kpi_columns USING (campaign)
WHERE kpi = 'ordered_ds_' || delivery_schedule_name
