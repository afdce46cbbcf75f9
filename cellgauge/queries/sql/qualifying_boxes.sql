-- The boxes that count as orders.
SELECT internal_user_id AS user_id, delivery_date, delivery_schedule_name, coalesce(gov, 0) AS gov,
       delivery_date - dayofweek(delivery_date)::INT AS week
FROM boxes
WHERE internal_user_id IS NOT NULL AND delivery_date IS NOT NULL
  AND delivery_schedule_type = 'normal' AND status <> 'canceled'
