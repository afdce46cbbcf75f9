-- Events whose client clock is plausible.
SELECT * FROM track_events
WHERE client_timestamp BETWEEN received_at - INTERVAL 720 HOUR AND received_at + INTERVAL 1 HOUR
