-- uses: payload_entries
SELECT ingest_id, arrival_ts AS ts, route, group_id, node_id,
       CASE WHEN body IS NULL THEN 'bad_json'
            WHEN route != 'NCMD' AND timestamp_type NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN 'bad_field'
            WHEN route = 'NBIRTH' AND seq_type NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN 'bad_field'
            WHEN metrics_type NOT IN ('NULL', 'ARRAY') OR bad_entry THEN 'bad_metrics'
       END AS cause
FROM payload_envelopes
LEFT JOIN (SELECT ingest_id, bool_or(NOT is_object OR name_type != 'VARCHAR') AS bad_entry
           FROM payload_entries GROUP BY ingest_id) USING (ingest_id)
WHERE route IN ('NBIRTH', 'NDATA', 'DDATA', 'NCMD') AND cause IS NOT NULL
