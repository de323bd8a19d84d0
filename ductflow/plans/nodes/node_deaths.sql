-- uses: last_changes
WITH deaths AS (
    SELECT *, (epoch_us(arrival_ts) - epoch_us(change.ts)) // 60000000 AS uptime_minutes
    FROM last_changes
    WHERE route = 'NDEATH' AND change.route = 'NBIRTH'
)
SELECT ingest_id, arrival_ts AS ts,
       if(uptime_minutes < 5, 'security', 'sparkplug') AS channel,
       if(uptime_minutes < 5, 'error', 'info') AS level,
       if(uptime_minutes < 5, 'unexpected_death', 'normal_shutdown') AS rule,
       group_id, node_id, uptime_minutes
FROM deaths
