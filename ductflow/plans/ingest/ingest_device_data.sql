-- uses: conform_to_catalog
SELECT ingest_id, pos, ts, group_id, node_id, device_id, metric_name, table_name,
       if(catalog_type = 'DOUBLE', number, NULL) AS value_double,
       if(catalog_type IN ('LONG', 'INT'), whole, NULL) AS value_long,
       if(catalog_type = 'BOOLEAN', sent = 'true', NULL) AS value_bool,
       if(catalog_type = 'STRING', sent, NULL) AS status
FROM valid_metrics JOIN conform_to_catalog USING (ingest_id, pos, table_name)
WHERE outcome = 'ok'
