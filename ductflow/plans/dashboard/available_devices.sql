SELECT 1 AS request, device_id FROM sensor_data WHERE device_id != ''
UNION
SELECT 2, device_id FROM sensor_data WHERE device_id != '' AND node_id = 'gw-central'
