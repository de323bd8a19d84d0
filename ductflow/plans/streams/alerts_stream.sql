-- uses: threshold_alerts, command_audit, parse_failures
SELECT ingest_id, pos, rule, level, ts, group_id, node_id, metric_name, value_num
FROM (FROM threshold_alerts
      UNION ALL BY NAME FROM command_audit WHERE rule = 'critical_command'
      UNION ALL BY NAME SELECT *, 'parse_failure' AS rule, 'error' AS level FROM parse_failures)
