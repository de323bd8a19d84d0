-- uses: series_readings
SELECT r.*, count(*) AS baseline_readings, avg(b.metric_value) AS baseline_mean,
       stddev_samp(b.metric_value) AS baseline_stddev,
       (r.metric_value - baseline_mean) / baseline_stddev AS z_score
FROM series_readings r JOIN series_readings b USING (node_id, device_id, metric_name)
WHERE b.ts < date_trunc('hour', r.ts) AND b.ts >= date_trunc('hour', r.ts) - INTERVAL 24 HOUR
GROUP BY r.node_id, r.device_id, r.metric_name, r.ts, r.metric_value
HAVING count(*) >= 8 AND min(b.metric_value) < max(b.metric_value) AND abs(z_score) > 4
