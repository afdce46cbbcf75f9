-- uses: activations delivered_invites
WITH credits AS (
    SELECT referrer_id, (epoch_us(activated_at) - epoch_us(sent_at)) / 3600e6 AS hours
    FROM delivered_invites JOIN activations USING (user_id)
    WHERE referrer_id <> user_id AND sent_at BETWEEN activated_at - INTERVAL 720 HOUR AND activated_at
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY sent_at, referrer_id) = 1
),
referrers AS (
    SELECT referrer_internal_user_id AS referrer_id, count(DISTINCT sent_to_email) AS invited_addresses
    FROM referral_invites
    WHERE referrer_internal_user_id IS NOT NULL AND sent_to_email IS NOT NULL AND sent_at IS NOT NULL
    GROUP BY ALL
)
SELECT referrer_id, invited_addresses, count(hours) AS converted_users, avg(hours) AS mean_hours_to_activate
FROM referrers LEFT JOIN credits USING (referrer_id)
GROUP BY ALL
