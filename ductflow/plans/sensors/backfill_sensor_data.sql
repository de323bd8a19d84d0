-- uses: reading_views, sensor_rows
WITH source AS (
    SELECT ts, r.node_id, r.device_id, metric_name,
           last(metric_value ORDER BY arrival_ts, ingest_id, pos) AS metric_value
    FROM reading_views r JOIN decoded_messages USING (ingest_id)
    WHERE scope = 'device' AND metric_value IS NOT NULL
    GROUP BY ALL
)
SELECT *, 'updated' AS action
FROM source SEMI JOIN sensor_rows USING (ts, node_id, device_id, metric_name)
UNION ALL
SELECT *, 'inserted' FROM source ANTI JOIN sensor_rows USING (ts, node_id, device_id, metric_name)
UNION ALL
SELECT *, 'kept' FROM sensor_rows ANTI JOIN source USING (ts, node_id, device_id, metric_name)
