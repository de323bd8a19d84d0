-- uses: node_sessions
WITH marked AS (
    SELECT *, end_reason = 'death' AND end_ts < birth_ts + INTERVAL 5 MINUTE AS crashed
    FROM node_sessions
), runs AS (
    SELECT *, count(*) FILTER (NOT crashed)
              OVER (PARTITION BY group_id, node_id ORDER BY birth_ts, birth_id) AS run
    FROM marked
)
SELECT first(birth_id ORDER BY birth_ts, birth_id) AS first_birth_id, group_id, node_id,
       min(birth_ts) AS start_ts, max(end_ts) AS end_ts, count(*) AS crashes
FROM runs
WHERE crashed
GROUP BY group_id, node_id, run
HAVING count(*) >= 2
