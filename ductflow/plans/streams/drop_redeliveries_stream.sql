-- uses: decoded_messages
SELECT ingest_id, arrival_ts, topic
FROM decoded_messages
QUALIFY coalesce(lag(arrival_ts) OVER (PARTITION BY topic, payload ORDER BY arrival_ts, ingest_id)
                 < arrival_ts - INTERVAL 10 MINUTE, true)
