-- uses: tagged_table_schemas
WITH listed AS (
    SELECT row_number() OVER () AS row_id, target_table,
           make_timestamp(coalesce(ts_nanos // 1000 - (ts_nanos % 1000 < 0)::INT,
                                   epoch_us(arrival_ts))) AS ts,
           coalesce(len(tag_list), 0) AS tags,
           list_concat([{field_name: t.tag_name, double_value: NULL::DOUBLE,
                         long_value: NULL::BIGINT, bool_value: NULL::BOOLEAN,
                         string_value: t.tag_value} FOR t IN tag_list], field_list) AS entries
    FROM tagged_rows WHERE target_table != ''
), firsts AS (
    SELECT row_id, target_table, ts, e.field_name AS column_name, e,
           CASE WHEN e.double_value IS NOT NULL THEN 'DOUBLE'
                WHEN e.long_value IS NOT NULL THEN 'LONG'
                WHEN e.bool_value IS NOT NULL THEN 'BOOLEAN'
                WHEN e.string_value IS NOT NULL THEN if(place <= tags, 'SYMBOL', 'STRING')
           END AS kind
    FROM (SELECT *, unnest(entries) AS e, generate_subscripts(entries, 1) AS place FROM listed)
    QUALIFY row_number() OVER (PARTITION BY row_id, e.field_name ORDER BY place) = 1
)
SELECT target_table, ts, column_name, column_type,
       if(column_type = 'DOUBLE', coalesce(e.double_value, e.long_value), NULL) AS double_value,
       if(column_type = 'LONG', e.long_value, NULL) AS long_value,
       if(column_type = 'BOOLEAN', e.bool_value, NULL) AS bool_value,
       if(column_type IN ('STRING', 'SYMBOL'), e.string_value, NULL) AS string_value
FROM firsts JOIN tagged_table_schemas USING (target_table, column_name)
WHERE kind IS NOT NULL
QUALIFY bool_and(kind = column_type OR kind = 'LONG' AND column_type = 'DOUBLE')
        OVER (PARTITION BY row_id)
