-- uses: last_changes
SELECT ingest_id, arrival_ts AS ts, group_id, node_id,
       if(change IS NULL, 'no_birth', 'after_death') AS cause
FROM last_changes
WHERE route = 'NDATA' AND change.route IS DISTINCT FROM 'NBIRTH'
