SELECT delivery_schedule_name, delivery_schedule_type, count(*) AS box_rows,
       count(*) FILTER (status = 'canceled') AS canceled_rows,
       count(DISTINCT internal_user_id) FILTER (status <> 'canceled') AS buyers,
       count(DISTINCT internal_user_id) FILTER (status <> 'canceled' AND nth_delivery = 1) AS first_box_buyers,
       coalesce(sum(gov) FILTER (status <> 'canceled'), 0)::DECIMAL(28, 2) AS gov,
       count(*) FILTER (status <> 'canceled' AND dessert_plates > 0) AS dessert_rows,
       quantile_disc(gov, 0.5) FILTER (status <> 'canceled') AS median_gov
FROM boxes
GROUP BY ALL
