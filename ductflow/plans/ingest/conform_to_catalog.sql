-- uses: metric_catalog
SELECT ingest_id, pos, table_name, m.column_type AS sent_type, c.column_type AS catalog_type,
       CASE WHEN table_name = '' THEN 'empty_name'
            WHEN (sent_type = 'STRING') != (catalog_type = 'STRING') THEN 'wrong_column'
            WHEN catalog_type = 'DOUBLE' AND number IS NOT NULL THEN 'ok'
            WHEN catalog_type = 'LONG' AND whole IS NOT NULL THEN 'ok'
            WHEN catalog_type = 'INT' AND try_cast(whole AS INT) IS NOT NULL THEN 'ok'
            WHEN catalog_type = upper(value_kind) THEN 'ok'
            ELSE 'bad_value' END AS outcome
FROM valid_metrics m LEFT JOIN metric_catalog c USING (table_name)
WHERE route = 'DDATA'
