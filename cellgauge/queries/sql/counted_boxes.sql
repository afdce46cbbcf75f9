-- uses: kept_dates
-- All live boxes, of any schedule type, on the kept dates.
SELECT k.*, b.gov, b.dessert_plates, b.nth_delivery
FROM (SELECT DISTINCT campaign, user_id, period_name, delivery_date FROM kept_dates) k
JOIN boxes b ON b.internal_user_id = k.user_id AND b.delivery_date = k.delivery_date AND b.status <> 'canceled'
