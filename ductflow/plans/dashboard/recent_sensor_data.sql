-- uses: sensor_rows
SELECT request,
       (row_number() OVER (PARTITION BY request ORDER BY ts DESC, node_id DESC, device_id DESC,
                           metric_name DESC, metric_value DESC))::INT AS rank,
       ts, node_id, device_id, metric_name, metric_value
FROM (SELECT 1 AS request, * FROM sensor_rows WHERE ts >= '2025-03-09'
      UNION ALL
      SELECT 2, * FROM sensor_rows WHERE ts >= '2025-03-09 12:00:00' AND device_id = 'ahu-main')
QUALIFY rank <= if(request = 1, 100, 50)
