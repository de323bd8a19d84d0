-- uses: node_rows
SELECT node_id, metric_name, date_trunc('hour', ts) AS hour_ts, count(*) AS row_count,
       count(*) FILTER (is_alarm) AS alarm_rows,
       min(metric_value) FILTER (isfinite(metric_value)) AS min_value,
       max(metric_value) FILTER (isfinite(metric_value)) AS max_value,
       avg(metric_value) FILTER (isfinite(metric_value)) AS mean_value
FROM node_rows
WHERE node_id IS NOT NULL AND metric_name IS NOT NULL
GROUP BY ALL
