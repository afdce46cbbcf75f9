-- uses: activations delivered_invites
WITH RECURSIVE parents AS (
    SELECT i.user_id, i.referrer_id
    FROM delivered_invites i
    JOIN activations u ON u.user_id = i.user_id
    JOIN activations r ON r.user_id = i.referrer_id
    WHERE i.sent_at <= u.activated_at AND r.activated_at < u.activated_at
    QUALIFY row_number() OVER (PARTITION BY i.user_id ORDER BY i.sent_at, i.referrer_id) = 1
),
chains (user_id, ancestor, steps) AS (
    SELECT user_id, user_id, 0 FROM activations
    UNION ALL
    SELECT c.user_id, p.referrer_id, c.steps + 1 FROM chains c JOIN parents p ON p.user_id = c.ancestor
)
SELECT user_id, referrer_id, root_id, depth, descendants
FROM (SELECT user_id, arg_max(ancestor, steps) AS root_id, max(steps) AS depth FROM chains GROUP BY ALL)
JOIN (SELECT ancestor AS user_id, count(*) - 1 AS descendants FROM chains GROUP BY ancestor) USING (user_id)
LEFT JOIN parents USING (user_id)
