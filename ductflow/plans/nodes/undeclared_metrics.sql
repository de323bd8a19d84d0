-- uses: valid_metrics, node_state
WITH announced AS (
    SELECT ingest_id AS birth_id, metric_name, arg_min(column_type, pos) AS announced_type
    FROM valid_metrics WHERE route = 'NBIRTH' GROUP BY ALL
), judged AS (
    SELECT m.*, CASE WHEN birth_id IS NULL THEN 'no_birth'
                     WHEN NOT birth.valid THEN 'invalid_birth'
                     WHEN announced_type IS NULL THEN 'not_announced'
                     WHEN announced_type != column_type THEN 'other_type' END AS problem
    FROM valid_metrics m
    JOIN node_state USING (ingest_id)
    LEFT JOIN announced USING (birth_id, metric_name)
    LEFT JOIN validate_payloads birth ON birth.ingest_id = birth_id
    WHERE m.route = 'DDATA'
)
SELECT group_id, node_id, metric_name, problem, count(*) AS occurrences,
       min(arrival_ts) AS first_ts, max(arrival_ts) AS last_ts
FROM judged
WHERE problem IS NOT NULL
GROUP BY ALL
