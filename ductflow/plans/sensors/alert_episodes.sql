-- uses: node_rows
WITH readings AS (
    SELECT node_id, metric_name, ts, max(metric_value) AS v
    FROM node_rows
    WHERE isfinite(metric_value) AND node_id IS NOT NULL AND metric_name IS NOT NULL
    GROUP BY ALL
), marked AS (
    SELECT *, contains(metric_name, 'Temperature') AND (v < -10 OR v > 60)
              OR contains(metric_name, 'CO2') AND v > 5000
              OR contains(metric_name, 'Alarms') AND abs(v) >= 1 AS abnormal
    FROM readings
), runs AS (
    SELECT *, count(*) FILTER (NOT abnormal) OVER series AS run, lead(ts) OVER series AS next_ts
    FROM marked
    WINDOW series AS (PARTITION BY node_id, metric_name ORDER BY ts)
)
SELECT node_id, metric_name, min(ts) AS start_ts, max(ts) AS last_ts,
       last(next_ts ORDER BY ts) AS cleared_ts, count(*) AS readings,
       min(v) AS min_value, max(v) AS max_value
FROM runs
WHERE abnormal
GROUP BY node_id, metric_name, run
