-- uses: valid_metrics
SELECT ingest_id, pos, metric_name, table_name, column_type,
       if(column_type = 'STRING', 'status', 'value') AS value_column
FROM valid_metrics
WHERE route != 'NDATA'
