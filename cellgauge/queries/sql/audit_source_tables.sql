WITH facts (table_name, user_id, copies) AS (
    SELECT 'status_changes', min(user_id), count(*) FROM status_changes t GROUP BY t
    UNION ALL SELECT 'boxes', min(internal_user_id), count(*) FROM boxes t GROUP BY t
    UNION ALL SELECT 'track_events', min(user_id), count(*) FROM track_events t GROUP BY t
    UNION ALL SELECT 'gift_card_orders', min(sender_internal_user_id), count(*) FROM gift_card_orders t GROUP BY t
    UNION ALL SELECT 'referral_invites', min(referrer_internal_user_id), count(*) FROM referral_invites t GROUP BY t
    UNION ALL SELECT 'offers', min(internal_user_id), count(*) FROM offers t GROUP BY t
    UNION ALL SELECT 'user_discounts', min(user_id), count(*) FROM user_discounts t GROUP BY t
    UNION ALL SELECT 'discount_redemptions', min(internal_user_id), count(*) FROM discount_redemptions t GROUP BY t
),
audited AS (
    SELECT unnest(['status_changes', 'boxes', 'track_events', 'gift_card_orders', 'referral_invites', 'offers',
                   'user_discounts', 'discount_redemptions']) AS table_name
)
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS row_count, coalesce(sum(copies - 1), 0)::BIGINT AS repeated_rows,
       coalesce(sum(copies) FILTER (user_id IS NULL), 0)::BIGINT AS null_user_rows,
       coalesce(sum(copies) FILTER (user_id IS NOT NULL AND internal_user_id IS NULL), 0)::BIGINT AS unknown_user_rows,
       count(DISTINCT user_id) AS distinct_users
FROM audited
LEFT JOIN facts USING (table_name)
LEFT JOIN (SELECT DISTINCT internal_user_id FROM users) ON internal_user_id = user_id
GROUP BY ALL
