-- uses: decoded_messages
SELECT ingest_id, arrival_ts AS ts, channel, level, rule, group_id, node_id, device_id, topic
FROM decoded_messages
JOIN (VALUES ('NBIRTH', 'birth_received', 'sparkplug', 'info'),
             ('NDATA', 'node_data_received', 'access', 'info'),
             ('DDATA', 'device_data_received', 'access', 'info'),
             ('NDEATH', 'death_received', 'sparkplug', 'warning'),
             ('UNKNOWN', 'unknown_message', 'system', 'warning')
     ) AS kinds (route, rule, channel, level) USING (route)
