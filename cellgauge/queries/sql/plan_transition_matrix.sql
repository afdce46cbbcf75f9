-- uses: readable_plan_changes
SELECT old_plan_dinners, old_plan_servings, new_plan_dinners, new_plan_servings,
       CASE WHEN growth > 0 THEN 'upgrade' WHEN growth < 0 THEN 'downgrade' ELSE 'same' END AS direction,
       count(DISTINCT message_id) AS messages, count(DISTINCT user_id) AS distinct_users
FROM readable_plan_changes
GROUP BY ALL
