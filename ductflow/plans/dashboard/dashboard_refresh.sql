-- uses: reading_views
WITH recent AS (FROM reading_views WHERE ts BETWEEN '2025-03-09' AND '2025-03-10')
SELECT 'sensor' AS panel, metric_name || ' (' || node_id || '/' || device_id || ')' AS target,
       epoch_ms(ts) AS epoch_ms, metric_value AS value
FROM recent WHERE scope = 'device' AND metric_name = 'Inputs/Room_temp' AND metric_value IS NOT NULL
UNION ALL
SELECT 'node', metric_name || ' (' || node_id || ')', epoch_ms(ts), metric_value
FROM recent
WHERE scope = 'node' AND metric_name = 'Inputs/Board_Temperature' AND metric_value IS NOT NULL
UNION ALL
SELECT 'alarms', 'Alarms', epoch_ms(ts), count(*) FROM recent WHERE is_alarm GROUP BY ts
