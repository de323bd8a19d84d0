-- uses: series_rows
WITH placed AS (
    SELECT *, [node_id, device_id, metric_name] AS series,
           (epoch_us(ts) - epoch_us(TIMESTAMP '2025-03-01')) // (7 * 86400000000 // 56 + 1) AS pixel
    FROM (SELECT DISTINCT * FROM series_rows WHERE ts BETWEEN '2025-03-01' AND '2025-03-08')
)
SELECT node_id, device_id, metric_name, ts, metric_value
FROM placed
WINDOW same AS (PARTITION BY series, pixel)
QUALIFY row_number() OVER (same ORDER BY ts, metric_value) IN (1, count(*) OVER same)
     OR row_number() OVER (same ORDER BY metric_value, ts) IN (1, count(*) OVER same)
