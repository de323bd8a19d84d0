-- uses: check_ticks, node_sessions, message_rates_stream
WITH nodes AS (
    SELECT tick, count(birth_id) AS registered_nodes,
           count(*) FILTER (birth_ts + INTERVAL 61 MINUTE <= tick) AS stale_nodes
    FROM check_ticks
    LEFT JOIN node_sessions ON birth_ts < tick AND tick <= coalesce(end_ts, 'infinity')
    GROUP BY tick
)
SELECT nodes.*, coalesce(commands, 0) AS commands, coalesce(data_messages, 0) AS data_messages,
       coalesce(command_alert, false) AS command_alert, coalesce(data_alert, false) AS data_alert
FROM nodes LEFT JOIN message_rates_stream ON tick = window_start + INTERVAL 1 MINUTE
