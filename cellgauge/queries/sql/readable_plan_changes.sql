-- Plan-change events whose four plan numbers can be read.
WITH texts AS (
    SELECT message_id, user_id, client_timestamp,
           json_extract_string(CASE WHEN json_valid(properties) THEN properties END,
               ['$.old_plan_dinners', '$.old_plan_servings', '$.new_plan_dinners', '$.new_plan_servings']) AS plan
    FROM track_events
    WHERE platform = 'web' AND event = 'Subscription Plan Changed'
),
numbers AS (
    SELECT * EXCLUDE (plan), TRY_CAST(plan[1] AS INT) AS old_plan_dinners,
           TRY_CAST(plan[2] AS INT) AS old_plan_servings,
           TRY_CAST(plan[3] AS INT) AS new_plan_dinners, TRY_CAST(plan[4] AS INT) AS new_plan_servings
    FROM texts
    WHERE regexp_full_match(array_to_string(plan, ';') || ';', '(-?[0-9]+;){4}')
)
SELECT *, new_plan_dinners::BIGINT * new_plan_servings - old_plan_dinners::BIGINT * old_plan_servings AS growth
FROM numbers
WHERE growth IS NOT NULL
