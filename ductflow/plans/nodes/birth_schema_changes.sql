-- uses: valid_metrics
WITH births AS (
    SELECT ingest_id, arrival_ts AS ts, group_id, node_id,
           lag(ingest_id) OVER (PARTITION BY group_id, node_id ORDER BY arrival_ts, ingest_id)
               AS previous_id
    FROM decoded_messages JOIN validate_payloads USING (ingest_id, route)
    WHERE valid AND route = 'NBIRTH'
), announced AS (
    SELECT ingest_id, metric_name, arg_min(data_type, pos) AS new_type
    FROM valid_metrics WHERE route = 'NBIRTH' GROUP BY ALL
), earlier AS (
    SELECT b.ingest_id, metric_name, new_type AS old_type
    FROM births b JOIN announced a ON a.ingest_id = previous_id
)
SELECT ingest_id, metric_name, ts, group_id, node_id,
       CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'removed'
            ELSE 'retyped' END AS change,
       old_type, new_type
FROM announced FULL JOIN earlier USING (ingest_id, metric_name) JOIN births USING (ingest_id)
WHERE previous_id IS NOT NULL AND old_type IS DISTINCT FROM new_type
