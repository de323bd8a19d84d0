-- uses: node_rows
SELECT ts, count(*) AS alarm_count
FROM node_rows
WHERE is_alarm AND ts BETWEEN '2025-03-01' AND '2025-03-08'
GROUP BY ts
