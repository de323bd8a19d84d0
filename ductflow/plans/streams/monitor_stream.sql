-- uses: unregistered_data, node_deaths, stale_periods
SELECT ts, rule, group_id, node_id, ingest_id, uptime_minutes AS minutes FROM node_deaths
UNION ALL
SELECT ts, 'deregistered', group_id, node_id, ingest_id, NULL FROM node_deaths
UNION ALL
SELECT ts, 'unregistered_data', group_id, node_id, ingest_id, NULL FROM unregistered_data
UNION ALL
SELECT first_tick, 'stale_node', group_id, node_id, NULL, 61 FROM stale_periods
UNION ALL
SELECT arrival_ts, 'registered', group_id, node_id, ingest_id, NULL FROM last_changes
WHERE route = 'NBIRTH' AND change.route IS DISTINCT FROM 'NBIRTH'
