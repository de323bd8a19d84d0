-- uses: load_audit_logs
WITH warnings AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY node_id, event ORDER BY ts) + INTERVAL 5 MINUTE
              AS opens
    FROM load_audit_logs
    WHERE level IN ('warning', 'error', 'critical') AND node_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY node_id, event ORDER BY ts) AS incident
    FROM warnings
)
SELECT node_id, event, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS entries,
       arg_max(level, list_position(['warning', 'error', 'critical'], level)) AS worst_level
FROM numbered
GROUP BY node_id, event, incident
