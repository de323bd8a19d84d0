-- uses: decoded_messages
-- Each message with the last birth or death of its node before it.
SELECT *, last_value(if(route IN ('NBIRTH', 'NDEATH'),
                        {route: route, id: ingest_id, ts: arrival_ts}, NULL) IGNORE NULLS)
          OVER (PARTITION BY group_id, node_id ORDER BY arrival_ts, ingest_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS change
FROM decoded_messages
