-- uses: campaign_members campaign_periods dated_changes
WITH changes AS (FROM dated_changes WHERE day <= DATE '2024-06-30'),
subjects AS (
    SELECT campaign, target_name, user_id, min(created_at) AS entered_at, min(day) AS entered_on
    FROM campaign_members JOIN campaign_periods USING (campaign) JOIN changes USING (user_id)
    WHERE period_name = 'promo_period' AND change_type IN (0, 1) AND day BETWEEN start_date AND end_date
    GROUP BY ALL
),
ends AS (
    SELECT *, (SELECT min(day) FROM changes c
               WHERE c.user_id = s.user_id AND change_type = 2 AND created_at > entered_at) AS left_on
    FROM subjects s
),
durations AS (
    SELECT campaign, target_name, (coalesce(left_on, DATE '2024-06-30') - entered_on)::INT AS duration_days,
           count(left_on) AS canceled, count(*) - count(left_on) AS censored
    FROM ends GROUP BY ALL
),
risks AS (
    SELECT *, sum(canceled + censored) OVER (PARTITION BY campaign, target_name ORDER BY duration_days DESC)::BIGINT
               AS at_risk
    FROM durations
)
SELECT campaign, target_name, duration_days, at_risk, canceled, censored,
       product(1 - canceled / at_risk) OVER (PARTITION BY campaign, target_name ORDER BY duration_days) AS survival
FROM risks
