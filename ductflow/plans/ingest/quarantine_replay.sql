-- uses: conform_to_catalog
WITH corrected AS (
    SELECT *, CASE WHEN outcome = 'ok' THEN NULL
                   WHEN table_name IN ('valve_position', 'zone_5_damper') THEN 'DOUBLE'
                   WHEN table_name = 'fan_rpm' THEN 'LONG'
                   WHEN table_name = 'door_open' THEN 'BOOLEAN' END AS new_type
    FROM valid_metrics JOIN conform_to_catalog USING (ingest_id, pos, table_name)
), judged AS (
    SELECT *, CASE WHEN new_type IS NULL THEN nullif(outcome, 'ok')
                   WHEN sent_type = 'STRING' THEN 'wrong_column'
                   WHEN new_type = 'DOUBLE' AND number IS NOT NULL THEN NULL
                   WHEN new_type = 'LONG' AND whole IS NOT NULL THEN NULL
                   WHEN new_type != upper(value_kind) THEN 'bad_value' END AS reason,
           if(reason IS NULL, coalesce(new_type, catalog_type), NULL) AS stored_type
    FROM corrected
)
SELECT ingest_id, pos,
       CASE WHEN outcome = 'ok' THEN 'kept' WHEN reason IS NULL THEN 'replayed'
            ELSE 'quarantined' END AS state,
       reason, ts, group_id, node_id, device_id, metric_name, table_name,
       if(stored_type = 'DOUBLE', number, NULL) AS value_double,
       if(stored_type IN ('LONG', 'INT'), whole, NULL) AS value_long,
       if(stored_type = 'BOOLEAN', sent = 'true', NULL) AS value_bool,
       if(stored_type = 'STRING', sent, NULL) AS status
FROM judged
