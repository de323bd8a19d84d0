-- uses: node_rows, sensor_rows
WITH alarms AS (
    SELECT node_id, metric_name, ts, max(metric_value) AS alarm_value
    FROM node_rows
    WHERE is_alarm AND isfinite(metric_value) AND metric_value != 0
      AND node_id IS NOT NULL AND metric_name IS NOT NULL
    GROUP BY ALL
), matched AS (
    SELECT a.*,
           max({ts: s.ts, v: metric_value}) FILTER (s.metric_name = 'Inputs/Room_temp') AS room,
           max({ts: s.ts, v: metric_value}) FILTER (s.metric_name = 'Inputs/CO2_ppm') AS air
    FROM alarms a
    LEFT JOIN sensor_rows s ON s.node_id = a.node_id AND isfinite(metric_value)
                           AND s.ts BETWEEN a.ts - INTERVAL 60 MINUTE AND a.ts
    GROUP BY ALL
)
SELECT node_id, metric_name, ts, alarm_value,
       room.v AS room_temp, room.ts AS room_temp_ts, air.v AS co2, air.ts AS co2_ts
FROM matched
