-- uses: decoded_messages
SELECT date_trunc('minute', arrival_ts) AS window_start,
       count(*) FILTER (route IN ('NCMD', 'DCMD')) AS commands,
       count(*) FILTER (route IN ('NDATA', 'DDATA')) AS data_messages,
       commands > 10 AS command_alert, data_messages > 1000 AS data_alert
FROM decoded_messages
WHERE route IN ('NCMD', 'DCMD', 'NDATA', 'DDATA')
GROUP BY window_start
