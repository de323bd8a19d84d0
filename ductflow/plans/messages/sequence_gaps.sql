-- uses: payload_envelopes
WITH steps AS (
    SELECT group_id, node_id,
           if(msg_type = 'NBIRTH', NULL, (seq - lag(seq) OVER node + 256) % 256) AS step
    FROM payload_envelopes
    WHERE msg_type IN ('NBIRTH', 'NDATA', 'DBIRTH', 'DDATA', 'DDEATH')
      AND seq_type != 'VARCHAR' AND seq BETWEEN 0 AND 255
    WINDOW node AS (PARTITION BY group_id, node_id ORDER BY arrival_ts, ingest_id)
)
SELECT group_id, node_id, count(*) AS received,
       count(*) FILTER (step = 0) AS repeated,
       count(*) FILTER (step BETWEEN 2 AND 128) AS gaps,
       count(*) FILTER (step > 128) AS backward,
       sum(if(step BETWEEN 2 AND 128, step - 1, 0))::BIGINT AS missing
FROM steps
GROUP BY ALL
