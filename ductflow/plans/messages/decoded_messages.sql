-- Messages with their topic's names and route, timed in UTC without a zone.
WITH split AS (
    SELECT *, string_split(regexp_replace(topic, '/$', ''), '/') AS levels FROM messages
)
SELECT ingest_id, make_timestamp(epoch_us(arrival_ts)) AS arrival_ts, topic, payload,
       if(len(levels) >= 4, levels[2], '') AS group_id,
       if(len(levels) >= 4, levels[3], '') AS msg_type,
       if(len(levels) >= 4, levels[4], '') AS node_id,
       coalesce(levels[5], '') AS device_id,
       CASE WHEN topic LIKE '%/NBIRTH/%' THEN 'NBIRTH'
            WHEN topic LIKE '%/DDATA/%' THEN 'DDATA'
            WHEN topic LIKE '%/NDATA/%' THEN 'NDATA'
            WHEN topic LIKE '%/NDEATH/%' THEN 'NDEATH'
            WHEN topic LIKE '%/NCMD/%' THEN 'NCMD'
            WHEN topic LIKE '%/DCMD/%' THEN 'DCMD'
            ELSE 'UNKNOWN' END AS route
FROM split
