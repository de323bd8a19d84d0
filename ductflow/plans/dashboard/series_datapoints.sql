-- uses: sensor_rows, node_rows
WITH candidates AS (
    SELECT 'Inputs/Room_temp (' || node_id || ')' AS target, ts,
           if(metric_name = 'Inputs/Room_temp', metric_value, NULL) AS value
    FROM sensor_rows WHERE node_id != ''
    UNION ALL
    SELECT 'Inputs/Board_Temperature (' || node_id || ')', ts,
           if(metric_name = 'Inputs/Board_Temperature', metric_value, NULL)
    FROM node_rows WHERE node_id != ''
    UNION ALL
    SELECT 'Alarms', ts, count(*) FROM node_rows WHERE is_alarm GROUP BY ts
    UNION ALL
    SELECT 'Alarms', NULL, NULL
), packed AS (
    SELECT target,
           coalesce(list({value: value, epoch_ms: epoch_us(ts) // 1000}
                         ORDER BY epoch_us(ts) // 1000, value)
                    FILTER (isfinite(value) AND ts BETWEEN '2025-03-09' AND '2025-03-10'), [])
               AS datapoints
    FROM candidates GROUP BY target
)
SELECT target, len(datapoints) AS points, datapoints FROM packed
