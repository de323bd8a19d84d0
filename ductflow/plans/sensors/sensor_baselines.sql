-- uses: series_readings
WITH RECURSIVE remaining AS (
    SELECT node_id, device_id, metric_name, metric_value AS v, 0 AS pass FROM series_readings
    UNION ALL
    SELECT * REPLACE (pass + 1 AS pass) FROM remaining
    WHERE pass < 5
    WINDOW series AS (PARTITION BY node_id, device_id, metric_name)
    QUALIFY abs(v - avg(v) OVER series) <= 3 * stddev_pop(v) OVER series + 1e-9
), passes AS (
    SELECT node_id, device_id, metric_name, pass, count(*) AS size, avg(v) AS mean,
           stddev_pop(v) AS deviation, min(v) AS low, max(v) AS high
    FROM remaining GROUP BY ALL
)
SELECT node_id, device_id, metric_name, max(size) AS readings, min(size) AS kept,
       (count(DISTINCT size) - 1)::INT AS rounds, arg_max(mean, pass) AS mean_value,
       arg_max(deviation, pass) AS stddev_value, max(low) AS min_value, min(high) AS max_value
FROM passes
GROUP BY node_id, device_id, metric_name
