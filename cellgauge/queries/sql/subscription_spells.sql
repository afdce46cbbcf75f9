-- uses: dated_changes
WITH states AS (SELECT user_id, created_at, bool_or(leaves_active) AS is_active FROM dated_changes GROUP BY ALL),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at)
              - row_number() OVER (PARTITION BY user_id, is_active ORDER BY created_at) AS island
    FROM states
),
spells AS (SELECT user_id, is_active, island, min(created_at) AS valid_from, count(*) AS instants
        FROM islands GROUP BY ALL)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY valid_from)::INT AS spell_no, is_active, valid_from,
       lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS valid_to, instants
FROM spells
