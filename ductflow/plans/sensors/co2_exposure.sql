-- uses: series_rows
WITH holds AS (
    SELECT node_id, device_id, ts, max(metric_value) AS ppm,
           least(lead(ts) OVER (PARTITION BY node_id, device_id ORDER BY ts),
                 ts + INTERVAL 60 MINUTE) AS till,
           ts::DATE + INTERVAL 1 DAY AS midnight
    FROM series_rows
    WHERE metric_name = 'Inputs/CO2_ppm' AND metric_value BETWEEN 0 AND 5000
    GROUP BY node_id, device_id, ts
), parts AS (
    SELECT *, ts::DATE AS day, epoch_us(least(till, midnight)) - epoch_us(ts) AS micros FROM holds
    UNION ALL
    SELECT *, midnight::DATE, epoch_us(till) - epoch_us(midnight) FROM holds WHERE till > midnight
)
SELECT node_id, device_id, day, sum(micros) / 60000000 AS measured_minutes,
       sum(if(ppm > 1000, micros, 0)) / 60000000 AS minutes_over_limit,
       sum(ppm * micros) / sum(micros) AS mean_ppm, max(ppm) AS max_ppm
FROM parts
GROUP BY ALL
