-- uses: payload_envelopes
-- Each entry of each payload's metrics, whatever it is.
WITH entries AS (
    SELECT ingest_id, unnest(json_extract(body, '$.metrics[*]')) AS entry,
           (generate_subscripts(json_extract(body, '$.metrics[*]'), 1) - 1)::INT AS pos
    FROM payload_envelopes
    WHERE metrics_type = 'ARRAY'
)
SELECT ingest_id, pos,
       coalesce(json_type(entry) = 'OBJECT', false) AS is_object,
       json_type(entry, '$.name') AS name_type,
       coalesce(entry ->> '$.name', '') AS metric_name,
       if(json_type(entry, '$.dataType') = 'VARCHAR', entry ->> '$.dataType', NULL) AS data_type,
       try_cast(trim(regexp_extract(entry -> '$.timestamp', '^(-?\d+|"\d+")(\.0+)?$', 1), '"')
                AS BIGINT) AS seconds,
       entry ->> '$.value' AS sent,
       CASE WHEN json_type(entry, '$.value') = 'VARCHAR' THEN 'string'
            WHEN json_type(entry, '$.value') = 'BOOLEAN' THEN 'boolean'
            WHEN regexp_matches(sent, '^-?\d+$') THEN 'integer'
            WHEN json_type(entry, '$.value') = 'DOUBLE' THEN 'float'
            ELSE 'other' END AS value_kind,
       if(value_kind IN ('integer', 'float'), try_cast(sent AS DOUBLE), NULL) AS number,
       if(number = trunc(number), try_cast(sent AS BIGINT), NULL) AS whole
FROM entries
