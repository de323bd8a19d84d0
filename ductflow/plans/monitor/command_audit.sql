-- uses: explode_metrics
SELECT ingest_id, NULL::INT AS pos, arrival_ts AS ts, 'security' AS channel, 'warning' AS level,
       if(route = 'NCMD', 'node_command', 'device_command') AS rule, group_id, node_id, device_id,
       NULL::VARCHAR AS metric_name, NULL::VARCHAR AS value_text
FROM decoded_messages
WHERE route IN ('NCMD', 'DCMD')
UNION ALL
SELECT ingest_id, pos, arrival_ts, 'security', 'critical', 'critical_command', group_id, node_id,
       device_id, metric_name, value_text
FROM explode_metrics JOIN decoded_messages USING (ingest_id)
WHERE route = 'NCMD' AND regexp_matches(metric_name, 'Emergency_stop|Reboot|shutdown')
