-- uses: validate_payloads
-- The metrics of valid messages, with their sender, time, table name and own column type.
SELECT e.* EXCLUDE (seconds), m.route, arrival_ts, group_id, node_id, device_id,
       try(make_timestamp(m.seconds * 1000000)) AS ts,
       regexp_replace(lower(regexp_replace(metric_name, '^[^/]*/', '')), '[^a-z0-9_]', '_', 'g')
           AS table_name,
       CASE WHEN data_type IN ('Float', 'Double') THEN 'DOUBLE'
            WHEN data_type = 'UInt64' THEN 'LONG'
            WHEN data_type = 'Int' THEN 'INT'
            WHEN data_type = 'Boolean' THEN 'BOOLEAN'
            WHEN data_type != '' OR value_kind = 'string' THEN 'STRING'
            WHEN value_kind = 'boolean' THEN 'BOOLEAN'
            WHEN value_kind = 'integer' THEN 'LONG'
            ELSE 'DOUBLE' END AS column_type
FROM payload_entries e
JOIN payload_envelopes m USING (ingest_id)
JOIN validate_payloads USING (ingest_id)
WHERE valid
