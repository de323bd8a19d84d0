-- uses: decoded_messages
SELECT ingest_id AS birth_id, group_id, node_id, arrival_ts AS birth_ts,
       lead(arrival_ts) OVER life AS end_ts,
       CASE lead(route) OVER life WHEN 'NBIRTH' THEN 'rebirth' WHEN 'NDEATH' THEN 'death'
            ELSE 'open' END AS end_reason
FROM decoded_messages
WHERE route IN ('NBIRTH', 'NDEATH')
WINDOW life AS (PARTITION BY group_id, node_id ORDER BY arrival_ts, ingest_id)
QUALIFY route = 'NBIRTH'
