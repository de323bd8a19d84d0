-- uses: payload_entries
WITH judged AS (
    SELECT ingest_id, route,
           CASE WHEN group_id = '' OR node_id = '' OR (route = 'DDATA' AND device_id = '')
                    THEN 'bad_topic'
                WHEN body IS NULL THEN 'bad_json'
                WHEN seconds IS NULL OR seq IS NULL OR metrics_type IS DISTINCT FROM 'ARRAY'
                    THEN 'bad_envelope'
                WHEN ingest_id IN (
                    SELECT e.ingest_id FROM payload_entries e
                    WHERE name_type IS DISTINCT FROM 'VARCHAR' OR data_type IS NULL
                       OR e.seconds IS NULL OR value_kind = 'other') THEN 'bad_metric'
                WHEN seconds NOT BETWEEN -62135596800 AND 253402300799 THEN 'bad_time'
           END AS reason
    FROM payload_envelopes
    WHERE route IN ('NBIRTH', 'DDATA', 'NDATA')
)
SELECT ingest_id, route, reason IS NULL AS valid, reason FROM judged
