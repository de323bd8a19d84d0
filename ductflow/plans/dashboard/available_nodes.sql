SELECT DISTINCT node_id FROM sensor_data
