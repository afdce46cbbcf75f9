-- uses: member_periods
SELECT campaign, user_id, period_name, count(sender_internal_user_id) > 0 AS gift_card_purchase
FROM member_periods
LEFT JOIN gift_card_orders ON sender_internal_user_id = user_id
    AND timezone('America/New_York', timezone('UTC', gift_card_order_placed_at))::DATE BETWEEN start_date AND end_date
GROUP BY ALL
