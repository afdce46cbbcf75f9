-- uses: compared_users member_baselines promo_orders
SELECT campaign, target_name,
       CASE WHEN count(DISTINCT x) > 1 THEN covar_pop(x, y) / var_pop(x) ELSE 0 END AS theta,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1
            THEN pow(corr(x, y), 2) ELSE 0 END AS variance_explained,
       avg(y) FILTER (tested) - avg(y) FILTER (NOT tested) AS raw_lift,
       raw_lift - theta * (avg(x) FILTER (tested) - avg(x) FILTER (NOT tested)) AS adjusted_lift
FROM compared_users
JOIN (SELECT campaign, user_id, gov_56d::DOUBLE AS x FROM member_baselines) USING (campaign, user_id)
JOIN (SELECT campaign, user_id, gov::DOUBLE AS y FROM promo_orders) USING (campaign, user_id)
GROUP BY campaign, target_name
HAVING count(DISTINCT tested) = 2
