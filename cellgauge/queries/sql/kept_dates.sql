-- uses: member_periods qualifying_boxes
-- The first delivery of each schedule inside each member's period.
SELECT campaign, user_id, period_name, delivery_schedule_name, min(delivery_date) AS delivery_date
FROM member_periods JOIN qualifying_boxes USING (user_id)
WHERE delivery_date BETWEEN start_date AND end_date
GROUP BY ALL
