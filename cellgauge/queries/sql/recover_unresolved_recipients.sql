-- uses: account_identifiers
WITH unresolved AS (
    SELECT *, row_number() OVER (ORDER BY campaign, target_name, prospect_id, external_id, email) AS recipient
    FROM (SELECT DISTINCT * EXCLUDE (user_id) FROM audiences WHERE user_id IS NULL)
),
tries AS (
    SELECT recipient, unnest([1, 2, 3, 4]) AS turn,
           unnest(['prospect_id', 'external_id', 'email', 'folded_email']) AS identifier_name,
           unnest([prospect_id::VARCHAR, external_id, email, lower(trim(email, ' '))]) AS identifier
    FROM unresolved
),
best AS (
    SELECT recipient, identifier_name, count(*) AS accounts, min(internal_user_id) AS account
    FROM tries JOIN account_identifiers USING (identifier_name, identifier)
    WHERE trim(identifier, ' ') <> ''
    GROUP BY recipient, turn, identifier_name
    QUALIFY row_number() OVER (PARTITION BY recipient ORDER BY count(*) > 1, turn) = 1
)
SELECT campaign, target_name, prospect_id, external_id, email, CASE WHEN accounts = 1 THEN account END AS user_id,
       CASE WHEN accounts = 1 THEN identifier_name WHEN accounts > 1 THEN 'ambiguous' ELSE 'none' END AS matched_on
FROM unresolved LEFT JOIN best USING (recipient)
