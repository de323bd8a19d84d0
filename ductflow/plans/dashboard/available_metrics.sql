SELECT 'sensor' AS scope, metric_name FROM sensor_data
UNION
SELECT 'node', metric_name FROM node_data
