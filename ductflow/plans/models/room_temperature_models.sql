-- uses: series_rows
WITH pairs AS (
    SELECT node_id, device_id, ts,
           max(metric_value) FILTER (metric_name = 'Inputs/Room_temp'
                                     AND metric_value BETWEEN -10 AND 60) AS room,
           max(metric_value) FILTER (metric_name = 'Inputs/Outside_temp'
                                     AND metric_value BETWEEN -60 AND 60) AS outside
    FROM series_rows GROUP BY ALL HAVING room IS NOT NULL AND outside IS NOT NULL
), fitted AS (
    SELECT node_id, device_id, regr_slope(room, outside) AS slope,
           regr_intercept(room, outside) AS intercept
    FROM pairs GROUP BY ALL HAVING count(*) >= 10 AND min(outside) < max(outside)
)
SELECT node_id, device_id, count(*) AS pairs, slope, intercept,
       sqrt(avg((room - intercept - slope * outside) ** 2)) AS rmse
FROM pairs JOIN fitted USING (node_id, device_id)
GROUP BY node_id, device_id, slope, intercept
