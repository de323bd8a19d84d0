-- uses: message_trail, birth_audit, threshold_alerts, command_audit, node_deaths, rate_alerts
-- uses: parse_failures, unregistered_data, stale_periods, periodic_checks
SELECT ts, channel, level, rule, group_id, node_id, device_id, ingest_id, pos, metric_name,
       value_text, coalesce(value_num, uptime_minutes, message_count, registered_nodes) AS value_num
FROM (
    FROM message_trail
    UNION ALL BY NAME FROM birth_audit
    UNION ALL BY NAME FROM threshold_alerts
    UNION ALL BY NAME FROM command_audit
    UNION ALL BY NAME FROM node_deaths
    UNION ALL BY NAME FROM rate_alerts
    UNION ALL BY NAME
    SELECT *, 'parse_failure' AS rule, 'security' AS channel, 'error' AS level FROM parse_failures
    UNION ALL BY NAME
    SELECT *, 'unregistered_data' AS rule, 'security' AS channel, 'warning' AS level
    FROM unregistered_data
    UNION ALL BY NAME
    SELECT *, first_tick AS ts, 'stale_node' AS rule, 'security' AS channel, 'warning' AS level
    FROM stale_periods
    UNION ALL BY NAME
    SELECT *, tick AS ts, 'periodic_check' AS rule, 'system' AS channel, 'info' AS level
    FROM periodic_checks
)
