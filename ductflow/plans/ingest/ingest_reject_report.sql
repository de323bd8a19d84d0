-- uses: conform_to_catalog
WITH rejects AS (
    SELECT ingest_id, reason FROM validate_payloads WHERE NOT valid
    UNION ALL
    SELECT ingest_id, outcome FROM conform_to_catalog WHERE outcome != 'ok'
), placed AS (
    SELECT arrival_ts::DATE AS day, group_id, reason, node_id, ingest_id,
           count(*) OVER (PARTITION BY arrival_ts::DATE, group_id, reason, node_id) AS of_node
    FROM rejects JOIN decoded_messages USING (ingest_id)
)
SELECT day, group_id, reason, count(*) AS rejects,
       count(DISTINCT ingest_id) AS message_count, count(DISTINCT node_id) AS node_count,
       first(node_id ORDER BY of_node DESC, node_id) AS worst_node,
       max(of_node) AS worst_node_rejects
FROM placed
GROUP BY ALL
