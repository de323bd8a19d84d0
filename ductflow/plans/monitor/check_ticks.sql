-- uses: decoded_messages
-- Every whole minute from the first after the earliest message to the first after the latest.
SELECT unnest(generate_series(date_trunc('minute', min(arrival_ts)) + INTERVAL 1 MINUTE,
                              date_trunc('minute', max(arrival_ts)) + INTERVAL 1 MINUTE,
                              INTERVAL 1 MINUTE)) AS tick
FROM decoded_messages
