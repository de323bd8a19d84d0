-- uses: message_rates_stream
SELECT window_start + INTERVAL 1 MINUTE AS ts, 'command_rate' AS rule, 'security' AS channel,
       'error' AS level, commands AS message_count
FROM message_rates_stream WHERE command_alert
UNION ALL
SELECT window_start + INTERVAL 1 MINUTE, 'data_rate', 'security', 'warning', data_messages
FROM message_rates_stream WHERE data_alert
