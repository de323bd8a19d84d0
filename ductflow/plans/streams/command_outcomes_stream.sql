-- uses: explode_metrics
WITH commands AS (
    SELECT ingest_id, arrival_ts AS ts, group_id, node_id, arg_min(metric_name, pos) AS command
    FROM explode_metrics JOIN decoded_messages USING (ingest_id)
    WHERE route = 'NCMD' AND regexp_matches(metric_name, 'Reboot|Rebirth')
      AND value_kind = 'boolean' AND value_text = 'true'
    GROUP BY ALL
)
SELECT c.*, first(b.ingest_id ORDER BY b.arrival_ts, b.ingest_id) AS birth_id,
       min(epoch_us(b.arrival_ts) - epoch_us(ts)) AS delay_micros
FROM commands c
LEFT JOIN decoded_messages b
       ON b.route = 'NBIRTH' AND b.group_id = c.group_id AND b.node_id = c.node_id
      AND (b.arrival_ts, b.ingest_id) > (ts, c.ingest_id) AND b.arrival_ts <= ts + INTERVAL 5 MINUTE
GROUP BY ALL
