-- uses: sensor_rows
SELECT request,
       (row_number() OVER (PARTITION BY request ORDER BY ts DESC, node_id DESC, device_id DESC,
                           metric_name DESC, metric_value DESC))::INT AS rank,
       epoch_us(ts) // 1000 - (epoch_us(ts) % 1000 < 0)::INT AS epoch_ms,
       node_id, device_id, metric_name, metric_value
FROM (SELECT 1 AS request, * FROM sensor_rows
      UNION ALL
      SELECT 2, * FROM sensor_rows WHERE node_id = 'gw-central')
QUALIFY rank <= 100
