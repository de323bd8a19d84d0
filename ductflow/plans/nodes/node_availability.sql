-- uses: node_sessions
WITH days AS (
    SELECT group_id, node_id,
           unnest(generate_series(min(birth_ts)::DATE::TIMESTAMP, TIMESTAMP '2025-03-09',
                                  INTERVAL 1 DAY)) AS midnight
    FROM node_sessions GROUP BY group_id, node_id
)
SELECT group_id, node_id, midnight::DATE AS day,
       sum(greatest(epoch_us(least(end_ts, midnight + INTERVAL 1 DAY))
                    - epoch_us(greatest(birth_ts, midnight)), 0))::BIGINT AS up_micros,
       up_micros / 86400000000 AS availability,
       count(*) FILTER (birth_ts::DATE = midnight) AS births,
       count(*) FILTER (end_ts::DATE = midnight AND end_reason = 'death') AS deaths
FROM days JOIN node_sessions USING (group_id, node_id)
GROUP BY group_id, node_id, midnight
