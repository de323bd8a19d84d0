-- uses: register_calls
WITH writes AS (
    SELECT *, (SELECT first({ts: r.ts, value: r.value} ORDER BY r.ts, r.value DESC)
               FROM register_calls r
               WHERE r.unit_id = w.unit_id AND r.op = 'read_holding' AND r.address = 367
                 AND r.value IS NOT NULL AND w.value IS NOT NULL
                 AND r.ts > w.ts AND r.ts <= w.ts + INTERVAL 3 SECOND) AS back
    FROM register_calls w
    WHERE op = 'write' AND address = 367
)
SELECT unit_id, ts, raw_value AS written, back.ts AS read_ts, back.value AS read_value,
       CASE WHEN value IS NULL THEN 'write_failed' WHEN back.value IS NULL THEN 'unverified'
            WHEN back.value = value THEN 'confirmed' ELSE 'mismatch' END AS outcome
FROM writes
