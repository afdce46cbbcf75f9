-- uses: campaign_members campaign_runs dated_changes qualifying_boxes
WITH lapsed AS (
    SELECT user_id, day AS canceled_on
    FROM (FROM dated_changes
            WHERE day <= DATE '2024-06-30' QUALIFY created_at = max(created_at) OVER (PARTITION BY user_id))
    GROUP BY user_id, day
    HAVING bool_or(change_type = 2) AND NOT bool_or(leaves_active) AND DATE '2024-06-30' - day BETWEEN 30 AND 365
),
addresses AS (SELECT internal_user_id AS user_id, min(email) AS email
        FROM users WHERE trim(email, ' ') <> '' GROUP BY ALL),
buyers AS (
    SELECT user_id, count(DISTINCT delivery_date) AS lifetime_boxes FROM qualifying_boxes
    WHERE delivery_date <= DATE '2024-06-30' GROUP BY ALL
)
SELECT user_id, email, canceled_on, lifetime_boxes
FROM lapsed JOIN addresses USING (user_id) JOIN buyers USING (user_id)
WHERE lifetime_boxes >= 2 AND user_id NOT IN (
    SELECT user_id FROM campaign_members JOIN campaign_runs USING (campaign) WHERE start_date >= DATE '2024-06-01')
