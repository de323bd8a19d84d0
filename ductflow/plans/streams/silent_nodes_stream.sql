-- uses: decoded_messages
SELECT ingest_id, group_id, node_id, arrival_ts AS last_seen,
       arrival_ts + INTERVAL 60 MINUTE AS alert_ts
FROM (SELECT *, max(arrival_ts) OVER () AS clock FROM decoded_messages)
WHERE route IN ('NBIRTH', 'NDATA', 'DDATA', 'NDEATH')
QUALIFY route != 'NDEATH' AND alert_ts < coalesce(
    lead(arrival_ts) OVER (PARTITION BY group_id, node_id ORDER BY arrival_ts, ingest_id), clock)
