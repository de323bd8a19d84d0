-- uses: last_changes
SELECT ingest_id, group_id, node_id, route,
       if(change.route = 'NBIRTH', change.id, NULL) AS birth_id,
       if(change.route = 'NBIRTH', change.ts, NULL) AS birth_ts
FROM last_changes
