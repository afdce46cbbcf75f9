-- uses: campaign_periods
-- Each campaign from its start to the end of its longest period.
SELECT campaign, start_date, max(end_date) AS end_date FROM campaign_periods GROUP BY ALL
