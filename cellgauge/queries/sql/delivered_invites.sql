-- Each invite with every account that has its address.
SELECT DISTINCT referrer_internal_user_id AS referrer_id, internal_user_id AS user_id, sent_at
FROM referral_invites JOIN users ON email = sent_to_email
WHERE referrer_internal_user_id IS NOT NULL AND internal_user_id IS NOT NULL
