-- uses: account_identifiers
WITH listed AS (
    SELECT campaign, unnest(['prospect_id', 'external_id', 'email']) AS identifier_name,
           unnest([prospect_id::VARCHAR, external_id, email]) AS identifier
    FROM audiences
),
linked AS (
    SELECT *, count(internal_user_id) OVER (PARTITION BY campaign, identifier_name, identifier) AS accounts
    FROM (SELECT DISTINCT * FROM listed WHERE identifier IS NOT NULL)
    LEFT JOIN account_identifiers USING (identifier_name, identifier)
)
SELECT campaign, identifier_name, count(DISTINCT identifier) AS listed_values,
       count(DISTINCT identifier) FILTER (accounts > 0) AS matched_values,
       count(DISTINCT identifier) FILTER (accounts > 1) AS ambiguous_values,
       count(DISTINCT internal_user_id) AS users_reached, matched_values / listed_values AS match_rate
FROM linked
GROUP BY campaign, identifier_name
