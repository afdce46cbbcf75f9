-- uses: label_responders campaign_cells
SELECT campaign, target_name, test_group, count(*) AS members, count(*) FILTER (responder) AS responders,
       avg(responder::INT) AS response_rate
FROM label_responders JOIN campaign_cells USING (campaign, target_name)
GROUP BY ALL
