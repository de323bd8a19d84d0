-- uses: conform_to_catalog
WITH verdicts AS (
    SELECT ingest_id, outcome = 'ok' AS taken FROM conform_to_catalog
    UNION ALL
    SELECT ingest_id, table_name != '' FROM valid_metrics
    WHERE route = 'NBIRTH' AND starts_with(metric_name, 'Inputs/')
), counts AS (
    SELECT ingest_id, count(*) FILTER (taken) AS taken, count(*) AS offered
    FROM verdicts GROUP BY ingest_id
)
SELECT ingest_id, route, group_id, node_id, device_id,
       CASE WHEN NOT valid THEN 'rejected' WHEN taken < offered THEN 'partial' ELSE 'ok' END
           AS status,
       if(valid, seq, NULL) AS seq,
       if(valid, replace(try(make_timestamp(seconds * 1000000))::VARCHAR, ' ', 'T'), NULL)
           AS iso_time,
       if(valid AND route = 'NBIRTH', coalesce(taken, 0), NULL) AS tables_created,
       if(valid AND route = 'DDATA', coalesce(taken, 0), NULL) AS inserted_metrics
FROM payload_envelopes
JOIN validate_payloads USING (ingest_id, route)
LEFT JOIN counts USING (ingest_id)
WHERE route != 'NDATA'
