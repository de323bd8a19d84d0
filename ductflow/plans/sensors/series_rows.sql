-- uses: sensor_rows
-- The device readings that belong to a series and have a finite value.
FROM sensor_rows
WHERE isfinite(metric_value)
  AND node_id IS NOT NULL AND device_id IS NOT NULL AND metric_name IS NOT NULL
