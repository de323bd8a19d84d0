-- uses: series_readings
WITH readings AS (
    SELECT [node_id, device_id, metric_name] AS series, ts, metric_value AS v FROM series_readings
), grid AS (
    SELECT series, unnest(range(TIMESTAMP '2025-03-09', TIMESTAMP '2025-03-10',
                                INTERVAL 15 MINUTE)) AS grid_ts
    FROM (SELECT DISTINCT series FROM readings WHERE ts::DATE = DATE '2025-03-09')
), around AS (
    SELECT grid.*, max({ts: epoch_us(ts), v: v}) FILTER (ts <= grid_ts) AS earlier,
           min({ts: epoch_us(ts), v: v}) FILTER (ts >= grid_ts) AS later
    FROM grid
    LEFT JOIN readings r ON r.series = grid.series
         AND ts BETWEEN grid_ts - INTERVAL 60 MINUTE AND grid_ts + INTERVAL 60 MINUTE
    GROUP BY ALL
)
SELECT series[1] AS node_id, series[2] AS device_id, series[3] AS metric_name, grid_ts,
       earlier.v AS carried_value,
       if(earlier.ts = later.ts, earlier.v, earlier.v + (later.v - earlier.v)
          * ((epoch_us(grid_ts) - earlier.ts) / (later.ts - earlier.ts))) AS interpolated_value
FROM around
