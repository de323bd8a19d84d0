-- uses: explode_metrics
WITH hits AS (
    SELECT ingest_id, pos, 'security' AS channel, 'birth_control' AS rule, metric_name, value_text
    FROM explode_metrics WHERE regexp_matches(metric_name, 'Emergency_stop|Reboot|Rebirth')
    UNION ALL
    SELECT ingest_id, pos, 'access', 'birth_hardware', metric_name, value_text
    FROM explode_metrics WHERE contains(metric_name, 'Hardware')
    UNION ALL
    SELECT ingest_id, NULL, 'sparkplug', 'birth_sequence', NULL,
           try_cast(split_part(body ->> '$.seq', '.', 1) AS HUGEINT)::VARCHAR
    FROM payload_envelopes ANTI JOIN parse_failures USING (ingest_id) WHERE seq_type IS NOT NULL
)
SELECT ingest_id, pos, arrival_ts AS ts, channel, 'info' AS level, rule, group_id, node_id,
       metric_name, value_text
FROM hits JOIN decoded_messages USING (ingest_id)
WHERE route = 'NBIRTH'
