WITH listed AS (
    SELECT row_number() OVER () AS row_id, target_table, epoch_us(arrival_ts) AS micros,
           list_concat(
               [{name: t.tag_name, type: if(t.tag_value IS NULL, NULL, 'SYMBOL')}
                FOR t IN tag_list],
               [{name: f.field_name,
                 type: CASE WHEN f.double_value IS NOT NULL THEN 'DOUBLE'
                            WHEN f.long_value IS NOT NULL THEN 'LONG'
                            WHEN f.bool_value IS NOT NULL THEN 'BOOLEAN'
                            WHEN f.string_value IS NOT NULL THEN 'STRING' END}
                FOR f IN field_list]) AS entries
    FROM tagged_rows WHERE target_table != ''
), firsts AS (
    SELECT target_table, micros, entry.name AS column_name, entry.type AS kind
    FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM listed)
    QUALIFY row_number() OVER (PARTITION BY row_id, entry.name ORDER BY place) = 1
), typed AS (
    SELECT *, first_value(kind) OVER (PARTITION BY target_table, column_name ORDER BY micros, kind)
              AS column_type
    FROM firsts WHERE column_name != '' AND kind IS NOT NULL
)
SELECT target_table, column_name, column_type, make_timestamp(min(micros)) AS first_seen,
       count(*) AS filled_rows, count(*) FILTER (kind != column_type) AS other_type_rows
FROM typed
GROUP BY target_table, column_name, column_type
