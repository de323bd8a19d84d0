-- uses: register_calls
WITH calls AS (
    SELECT *, ts::DATE AS day, if(result_code = 0, duration_ms, NULL) AS ms,
           count(*) OVER (PARTITION BY unit_id, ts::DATE, op, result_code) AS with_code
    FROM register_calls
)
SELECT unit_id, day, op, count(*) AS calls, count(*) FILTER (result_code != 0) AS failures,
       count(*) - count(result_code) AS unknown_results, failures / count(*) AS failure_rate,
       first(result_code ORDER BY with_code DESC, result_code) FILTER (result_code != 0)
           AS top_error,
       list(ms ORDER BY ms)[(count(ms) * 50 + 99) // 100] AS median_ms,
       list(ms ORDER BY ms)[(count(ms) * 95 + 99) // 100] AS p95_ms,
       max(ms) AS max_ms
FROM calls
GROUP BY unit_id, day, op
