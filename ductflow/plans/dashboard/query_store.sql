-- uses: reading_views, table_statistics
WITH in_range AS (
    SELECT * FROM reading_views WHERE ts BETWEEN TIMESTAMP '2025-03-05' AND TIMESTAMP '2025-03-09'
)
SELECT 1 AS request, NULL::INT AS rank, NULL::TIMESTAMP AS ts, NULL::VARCHAR AS node_id,
       NULL::VARCHAR AS device_id, table_name AS name, readings::DOUBLE AS value
FROM table_statistics
UNION ALL
SELECT 2, (row_number() OVER (ORDER BY ts DESC, ingest_id DESC, pos DESC))::INT AS place,
       ts, node_id, device_id, NULL, coalesce(value_double, value_long, value_bool::INT)
FROM ingest_device_data WHERE table_name = 'fan_rpm' AND ts >= TIMESTAMP '2025-03-08'
QUALIFY place <= 500
UNION ALL
SELECT 3, NULL, ts, NULL, NULL, NULL, metric_value FROM in_range
WHERE scope = 'device' AND metric_name = 'Inputs/Outside_temp' AND device_id = 'ahu-main'
UNION ALL
SELECT 4, NULL, ts, NULL, NULL, NULL, metric_value FROM in_range
WHERE scope = 'node' AND metric_name = 'Inputs/Plant_CO2'
UNION ALL
SELECT 5, NULL, ts, NULL, NULL, NULL, count(*) FROM in_range WHERE is_alarm GROUP BY ts
UNION ALL
SELECT 6, (row_number() OVER (ORDER BY ts DESC, device_id DESC, metric_name DESC,
                                       metric_value DESC))::INT AS place,
       ts, node_id, device_id, metric_name, metric_value
FROM reading_views WHERE scope = 'device' AND node_id = 'gw-central'
QUALIFY place <= 20
UNION ALL
SELECT DISTINCT 7, NULL, NULL, NULL, device_id, NULL, NULL FROM reading_views WHERE device_id != ''
