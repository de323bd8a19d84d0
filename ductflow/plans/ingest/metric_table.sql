-- uses: ingest_device_data
SELECT ts, node_id AS node_name, device_id AS device_name, status
FROM ingest_device_data
WHERE table_name = 'drive_state'
