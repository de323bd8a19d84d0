-- uses: series_readings
WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY node_id, device_id, metric_name ORDER BY ts)
              - row_number() OVER (PARTITION BY node_id, device_id, metric_name, metric_value + 0
                                   ORDER BY ts) AS run
    FROM series_readings
)
SELECT node_id, device_id, metric_name, min(ts) AS start_ts, max(ts) AS end_ts,
       count(*) AS readings, metric_value AS stuck_value
FROM runs
GROUP BY node_id, device_id, metric_name, metric_value, run
HAVING count(*) >= 6 AND max(ts) >= min(ts) + INTERVAL 18 HOUR
