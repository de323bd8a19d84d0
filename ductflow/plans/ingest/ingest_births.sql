-- uses: valid_metrics
SELECT ingest_id, pos, group_id, node_id, table_name, column_type,
       row_number() OVER (PARTITION BY table_name ORDER BY arrival_ts, ingest_id, pos) = 1
           AND table_name NOT IN (SELECT metric_table FROM known_tables) AS created
FROM valid_metrics
WHERE route = 'NBIRTH' AND starts_with(metric_name, 'Inputs/') AND table_name != ''
