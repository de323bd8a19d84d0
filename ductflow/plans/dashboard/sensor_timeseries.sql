-- uses: sensor_rows
SELECT 1 AS request, ts, metric_value FROM sensor_rows
WHERE metric_name = 'Inputs/Room_temp' AND ts BETWEEN '2025-03-01' AND '2025-03-08'
UNION ALL
SELECT 2, ts, metric_value FROM sensor_rows
WHERE metric_name = 'Inputs/CO2_ppm' AND node_id = 'gw-central' AND device_id = 'ahu-main'
  AND ts BETWEEN '2025-03-09' AND '2025-03-10'
UNION ALL
SELECT 3, ts, metric_value FROM sensor_rows
WHERE metric_name = 'Inputs/Fan_rpm' AND device_id = 'ahu-main'
  AND ts BETWEEN '2025-03-09' AND '2025-03-10'
