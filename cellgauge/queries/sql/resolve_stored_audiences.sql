-- uses: account_identifiers
WITH choices AS (
    SELECT campaign, CASE WHEN count(user_id) > 0 THEN 'user_id' WHEN count(prospect_id) > 0 THEN 'prospect_id'
                          WHEN count(external_id) > 0 THEN 'external_id' WHEN count(email) > 0 THEN 'email' END
                                     AS matched_on
    FROM audiences GROUP BY campaign
)
SELECT campaign, target_name, coalesce(user_id, internal_user_id) AS user_id, prospect_id, external_id, email,
       matched_on
FROM audiences
JOIN choices USING (campaign)
LEFT JOIN account_identifiers ON identifier_name = matched_on AND identifier =
    CASE matched_on WHEN 'prospect_id' THEN prospect_id::VARCHAR WHEN 'external_id' THEN external_id ELSE email END
WHERE matched_on IS NOT NULL
