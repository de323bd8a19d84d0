-- uses: register_calls
WITH observations AS (
    SELECT unit_id, ts, arg_max(mode_text, value) AS mode_text
    FROM register_calls WHERE quantity = 'run_mode' AND value IS NOT NULL GROUP BY ALL
), steps AS (
    SELECT *, epoch_us(lead(ts) OVER unit) - epoch_us(ts) AS micros,
           lag(mode_text) OVER unit IS DISTINCT FROM mode_text AS entered
    FROM observations
    WINDOW unit AS (PARTITION BY unit_id ORDER BY ts)
)
SELECT unit_id, ts::DATE AS day, mode_text, count(*) AS observations,
       sum(if(micros <= 60000000, micros, 0))::BIGINT AS duration_micros,
       count(*) FILTER (entered) AS entries
FROM steps
GROUP BY ALL
