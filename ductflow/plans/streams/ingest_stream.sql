-- uses: ingest_device_data, ingest_node_data
SELECT ingest_id, pos, 'device' AS scope, * EXCLUDE (ingest_id, pos) FROM ingest_device_data
UNION ALL BY NAME
SELECT *, 'node' AS scope FROM ingest_node_data
