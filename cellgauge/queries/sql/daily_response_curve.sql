-- uses: campaign_members campaign_runs qualifying_boxes
WITH firsts AS (
    SELECT campaign, target_name, m.user_id, min(delivery_date) AS first_order
    FROM campaign_members m
    JOIN campaign_runs USING (campaign)
    LEFT JOIN qualifying_boxes b ON b.user_id = m.user_id AND delivery_date BETWEEN start_date AND end_date
    GROUP BY ALL
),
days AS (SELECT campaign, start_date, unnest(range(end_date - start_date + 1))::INT AS day_no FROM campaign_runs)
SELECT campaign, target_name, start_date + day_no AS calendar_day, day_no,
       count(*) FILTER (first_order = start_date + day_no) AS new_buyers,
       count(*) FILTER (first_order <= start_date + day_no) AS cumulative_buyers,
       cumulative_buyers / count(*) AS cumulative_rate
FROM firsts JOIN days USING (campaign)
GROUP BY campaign, target_name, start_date, day_no
