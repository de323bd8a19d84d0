-- uses: series_rows
SELECT grain, node_id, device_id, metric_name, date_trunc(grain, ts) AS bucket_ts,
       count(*) AS readings, min(metric_value) AS min_value, max(metric_value) AS max_value,
       avg(metric_value) AS mean_value,
       first(metric_value ORDER BY ts, metric_value DESC) AS first_value,
       last(metric_value ORDER BY ts, metric_value) AS last_value
FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM series_rows)
GROUP BY ALL
