-- uses: ingest_device_data
SELECT table_name, column_type, count(*) OVER () AS total_tables, count(ingest_id) AS readings,
       count(DISTINCT metric_name) AS metric_names, min(ts) AS first_ts, max(ts) AS last_ts
FROM metric_catalog LEFT JOIN ingest_device_data USING (table_name)
GROUP BY table_name, column_type
