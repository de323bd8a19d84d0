-- uses: series_readings
FROM series_readings QUALIFY ts = max(ts) OVER (PARTITION BY node_id, device_id, metric_name)
