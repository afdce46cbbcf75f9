-- uses: member_periods counted_boxes
SELECT campaign, user_id, period_name, count(DISTINCT delivery_date) AS total_boxes_ordered,
       coalesce(sum(gov), 0)::DECIMAL(28, 2) AS gov, count(*) FILTER (dessert_plates > 0) AS desserts_ordered
FROM member_periods LEFT JOIN counted_boxes USING (campaign, user_id, period_name)
GROUP BY ALL
