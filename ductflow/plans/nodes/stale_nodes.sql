-- uses: node_sessions
SELECT group_id, node_id, birth_ts,
       (epoch_us(TIMESTAMP '2025-03-10') - epoch_us(birth_ts)) // 60000000 AS minutes_since_birth
FROM node_sessions
WHERE minutes_since_birth > 60 AND (end_ts IS NULL OR end_ts >= TIMESTAMP '2025-03-10')
