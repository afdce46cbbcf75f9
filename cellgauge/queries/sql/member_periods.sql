-- uses: campaign_members campaign_periods
-- Each user once per campaign and period.
SELECT DISTINCT campaign, user_id, period_name, start_date, end_date
FROM campaign_members JOIN campaign_periods USING (campaign)
