-- uses: series_rows
-- One reading per series and time.
SELECT node_id, device_id, metric_name, ts, max(metric_value) AS metric_value
FROM series_rows
GROUP BY ALL
