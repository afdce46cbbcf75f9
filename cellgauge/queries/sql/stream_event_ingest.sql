-- uses: accepted_events
SELECT platform, timezone('America/New_York', timezone('UTC', client_timestamp))::DATE AS local_day,
       count(*) AS messages,
       count(*) FILTER (first_received_at > client_timestamp + INTERVAL 1 HOUR) AS late_messages
FROM (SELECT * EXCLUDE (received_at), min(received_at) AS first_received_at FROM accepted_events GROUP BY ALL)
GROUP BY ALL
