-- Each value by which an account can be looked up.
SELECT DISTINCT * FROM (
    SELECT internal_user_id, unnest(['prospect_id', 'external_id', 'email', 'folded_email']) AS identifier_name,
           unnest([internal_marketing_prospect_id::VARCHAR, external_id, email, lower(trim(email, ' '))]) AS identifier
    FROM users WHERE internal_user_id IS NOT NULL
)
