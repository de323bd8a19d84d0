-- uses: decoded_messages
WITH since_death AS (
    FROM decoded_messages
    WHERE route IN ('NBIRTH', 'NDEATH')
    QUALIFY bool_and(route = 'NBIRTH')
            OVER (PARTITION BY group_id, node_id ORDER BY arrival_ts DESC, ingest_id DESC)
)
SELECT group_id, node_id, last(ingest_id ORDER BY arrival_ts, ingest_id) AS birth_id,
       max(arrival_ts) AS birth_ts, count(*) AS births, min(arrival_ts) AS registered_since
FROM since_death
GROUP BY ALL
