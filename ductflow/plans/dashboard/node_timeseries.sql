-- uses: node_rows
SELECT 1 AS request, ts, metric_value FROM node_rows
WHERE metric_name = 'Inputs/Board_Temperature' AND ts BETWEEN '2025-03-01' AND '2025-03-08'
UNION ALL
SELECT 2, ts, metric_value FROM node_rows
WHERE metric_name = 'Inputs/Plant_CO2' AND node_id = 'gw-central'
  AND ts BETWEEN '2025-03-09' AND '2025-03-10'
