-- uses: series_rows
SELECT node_id, device_id, ts,
       max(metric_value) FILTER (metric_name = 'Inputs/Room_temp') AS room_temp,
       max(metric_value) FILTER (metric_name = 'Inputs/Outside_temp') AS outside_temp,
       max(metric_value) FILTER (metric_name = 'Inputs/CO2_ppm') AS co2,
       max(metric_value) FILTER (metric_name = 'Inputs/Humidity') AS humidity,
       max(metric_value) FILTER (metric_name = 'Inputs/Fan_rpm') AS fan_rpm
FROM series_rows
GROUP BY ALL
HAVING coalesce(room_temp, outside_temp, co2, humidity, fan_rpm) IS NOT NULL
