-- uses: sensor_rows
WITH gaps AS (
    SELECT node_id, device_id, ts AS last_seen,
           lead(ts) OVER (PARTITION BY node_id, device_id ORDER BY ts) AS resumed_ts,
           epoch_us(coalesce(resumed_ts, TIMESTAMP '2025-03-10')) - epoch_us(ts) AS micros
    FROM (SELECT DISTINCT node_id, device_id, ts FROM sensor_rows WHERE ts <= '2025-03-10')
), usual AS (
    SELECT node_id, device_id, list(micros ORDER BY micros)[(count(*) + 1) // 2] AS usual_micros
    FROM gaps WHERE resumed_ts IS NOT NULL GROUP BY node_id, device_id
)
SELECT node_id, device_id, last_seen, resumed_ts, micros // 60000000 AS silent_minutes
FROM gaps JOIN usual USING (node_id, device_id)
WHERE micros > 3600000000 AND micros > 3 * usual_micros
