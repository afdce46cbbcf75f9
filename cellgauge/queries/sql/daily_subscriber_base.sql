-- uses: dated_changes subscription_spells
WITH days AS (
    SELECT first_day + unnest(range(last_day - first_day + 1))::INT AS calendar_day
    FROM (SELECT min(day) AS first_day, max(day) AS last_day FROM dated_changes)
),
active_spells AS (
    SELECT timezone('America/New_York', timezone('UTC', valid_from))::DATE AS since,
           coalesce(timezone('America/New_York', timezone('UTC', valid_to))::DATE, DATE '9999-12-31') AS until
    FROM subscription_spells WHERE is_active
),
base AS (
    SELECT calendar_day, count(since) AS active_users
    FROM days LEFT JOIN active_spells ON since <= calendar_day AND calendar_day < until GROUP BY ALL
)
SELECT calendar_day, active_users, count(DISTINCT user_id) FILTER (change_type = 0) AS activations,
       count(DISTINCT user_id) FILTER (change_type = 1) AS reactivations,
       count(DISTINCT user_id) FILTER (change_type = 2) AS cancelations,
       active_users - lag(active_users, 1, 0) OVER (ORDER BY calendar_day) AS net_change
FROM base LEFT JOIN dated_changes ON day = calendar_day
GROUP BY calendar_day, active_users
