-- uses: valid_metrics
WITH tables AS (
    SELECT metric_table AS table_name, column_type, NULL AS first_metric_name,
           make_timestamp(epoch_us(created_ts)) AS first_seen
    FROM known_tables
    UNION ALL
    SELECT table_name, column_type, metric_name, arrival_ts
    FROM valid_metrics
    WHERE (route = 'DDATA' OR route = 'NBIRTH' AND starts_with(metric_name, 'Inputs/'))
      AND table_name != '' AND table_name NOT IN (SELECT metric_table FROM known_tables)
    QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY arrival_ts, ingest_id, pos) = 1
)
SELECT table_name, column_type, if(column_type = 'STRING', 'status', 'value') AS value_column,
       first_metric_name, first_seen
FROM tables
