-- uses: check_ticks, node_sessions
SELECT birth_id, group_id, node_id, min(tick) AS first_tick, max(tick) AS last_tick,
       count(*) AS warnings, max((epoch_us(tick) - epoch_us(birth_ts)) // 60000000) AS max_minutes
FROM node_sessions
JOIN check_ticks ON tick >= birth_ts + INTERVAL 61 MINUTE AND tick <= coalesce(end_ts, 'infinity')
GROUP BY ALL
