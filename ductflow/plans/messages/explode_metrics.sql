-- uses: payload_entries, parse_failures
SELECT ingest_id, pos, metric_name, data_type, value_kind,
       CASE value_kind WHEN 'other' THEN 'unknown_type'
                       WHEN 'float' THEN printf('%.6f', number)
                       ELSE sent END AS value_text
FROM payload_entries
JOIN decoded_messages USING (ingest_id)
ANTI JOIN parse_failures USING (ingest_id)
WHERE route IN ('NBIRTH', 'NDATA', 'DDATA', 'NCMD')
