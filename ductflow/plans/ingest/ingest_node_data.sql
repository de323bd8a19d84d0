-- uses: valid_metrics
SELECT ingest_id, pos, ts, group_id, node_id, metric_name,
       if(value_kind = 'float', number, NULL) AS value_double,
       if(value_kind = 'integer', whole, NULL) AS value_long,
       if(value_kind = 'boolean', sent = 'true', NULL) AS value_bool,
       if(value_kind = 'string', sent, NULL) AS status,
       regexp_matches(metric_name, 'Alarms|Emergency') AS is_alarm
FROM valid_metrics
WHERE route = 'NDATA' AND NOT (value_kind = 'integer' AND whole IS NULL)
