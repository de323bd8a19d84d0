-- uses: explode_metrics
WITH births AS (
    SELECT group_id, node_id, arrival_ts, ingest_id, arg_min(value_text, pos) AS hardware
    FROM explode_metrics JOIN decoded_messages USING (ingest_id)
    WHERE route = 'NBIRTH' AND contains(metric_name, 'Hardware') AND value_kind = 'string'
    GROUP BY ALL
), marked AS (
    SELECT *, hardware IS DISTINCT FROM lag(hardware)
              OVER (PARTITION BY group_id, node_id ORDER BY arrival_ts, ingest_id) AS changed
    FROM births
), numbered AS (
    SELECT *, count(*) FILTER (changed)
              OVER (PARTITION BY group_id, node_id ORDER BY arrival_ts, ingest_id) AS version
    FROM marked
)
SELECT group_id, node_id, version::INT AS version, hardware, min(arrival_ts) AS valid_from,
       lead(min(arrival_ts)) OVER (PARTITION BY group_id, node_id ORDER BY version) AS valid_to,
       count(*) AS births
FROM numbered
GROUP BY group_id, node_id, version, hardware
