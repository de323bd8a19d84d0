-- uses: decoded_messages
-- Each payload as JSON. DuckDB also takes nan, inf and trailing commas, so those are ruled out
-- first. Of a repeated key it keeps the first value, so this holds for payloads without any.
WITH parsed AS (
    SELECT *, CASE WHEN NOT json_valid(payload) OR NOT regexp_matches(payload, '^\s*\{') THEN NULL
                   WHEN regexp_matches(regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'),
                                       '(?i)nan|inf|,\s*[\]}]') THEN NULL
                   ELSE payload END::JSON AS body
    FROM decoded_messages
)
SELECT *,
       json_type(body, '$.timestamp') AS timestamp_type,
       json_type(body, '$.seq') AS seq_type,
       json_type(body, '$.metrics') AS metrics_type,
       try_cast(trim(regexp_extract(body -> '$.timestamp', '^(-?\d+|"\d+")(\.0+)?$', 1), '"')
                AS BIGINT) AS seconds,
       try_cast(trim(regexp_extract(body -> '$.seq', '^(-?\d+|"\d+")(\.0+)?$', 1), '"')
                AS BIGINT) AS seq
FROM parsed
