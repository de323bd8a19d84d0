-- uses: ingest_stream
SELECT ingest_id, pos, scope, ts, node_id, device_id, metric_name,
       coalesce(value_double, value_long::DOUBLE, value_bool::INT::DOUBLE) AS metric_value, is_alarm
FROM ingest_stream
