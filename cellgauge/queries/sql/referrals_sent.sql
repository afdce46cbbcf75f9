-- uses: member_periods
SELECT campaign, user_id, period_name, count(DISTINCT sent_to_email) AS num_referrals_sent,
       count(sent_at) > 0 AS sent_referral
FROM member_periods
LEFT JOIN referral_invites ON referrer_internal_user_id = user_id
    AND timezone('America/New_York', timezone('UTC', sent_at))::DATE BETWEEN start_date AND end_date
GROUP BY ALL
