-- uses: member_periods qualifying_boxes dated_changes
WITH orders_before AS (
    SELECT campaign, m.user_id, start_date, count(DISTINCT delivery_date) AS lifetime_boxes,
           count(DISTINCT delivery_date) FILTER (delivery_date >= start_date - 56) AS boxes_56d,
           coalesce(sum(gov) FILTER (delivery_date >= start_date - 56), 0)::DECIMAL(28, 2) AS gov_56d,
           min(start_date - delivery_date)::INT AS days_since_last_box
    FROM member_periods m LEFT JOIN qualifying_boxes b ON b.user_id = m.user_id AND delivery_date < start_date
    WHERE period_name = 'promo_period'
    GROUP BY ALL
)
SELECT * EXCLUDE (start_date),
       coalesce((SELECT leaves_active FROM dated_changes c WHERE c.user_id = o.user_id AND c.day < o.start_date
                 ORDER BY created_at DESC, leaves_active DESC LIMIT 1), false) AS active_before
FROM orders_before o
