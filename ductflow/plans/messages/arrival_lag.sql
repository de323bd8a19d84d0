-- uses: validate_payloads
WITH lags AS (
    SELECT group_id, node_id, arrival_ts::DATE AS day, seconds,
           epoch(date_trunc('second', arrival_ts))::BIGINT - seconds AS lag
    FROM payload_envelopes JOIN validate_payloads USING (ingest_id, route)
    WHERE valid AND route != 'NBIRTH'
)
SELECT group_id, node_id, day, count(*) AS message_count,
       count(*) FILTER (lag < 0) AS ahead,
       count(*) FILTER (seconds < epoch(day)) AS earlier_day,
       min(lag) AS min_lag_s,
       list(lag ORDER BY lag)[(count(*) + 1) // 2] AS median_lag_s,
       max(lag) AS max_lag_s
FROM lags
GROUP BY group_id, node_id, day
