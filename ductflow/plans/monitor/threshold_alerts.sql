-- uses: explode_metrics
WITH numbers AS (
    FROM payload_entries SEMI JOIN explode_metrics USING (ingest_id, pos)
    JOIN decoded_messages USING (ingest_id)
), hits AS (
    SELECT *, 'node_temperature' AS rule, 'warning' AS level, number AS value_num FROM numbers
    WHERE route = 'NDATA' AND contains(metric_name, 'Temperature') AND (number < -10 OR number > 60)
    UNION ALL
    SELECT *, 'co2', 'error', number FROM numbers
    WHERE route = 'NDATA' AND contains(metric_name, 'CO2') AND number > 5000
    UNION ALL
    SELECT *, 'alarm_code', 'error', trunc(number) FROM numbers
    WHERE route = 'NDATA' AND contains(metric_name, 'Alarms') AND abs(number) >= 1
    UNION ALL
    SELECT *, 'device_temperature', 'warning', number FROM numbers
    WHERE route = 'DDATA' AND metric_name = 'temperature' AND (number < -10 OR number > 60)
)
SELECT ingest_id, pos, arrival_ts AS ts, 'security' AS channel, level, rule, group_id, node_id,
       device_id, metric_name, value_num
FROM hits
