WITH trades AS (
    SELECT *, [f FOR f IN field_list IF f.field_name = 'price'][1] AS p,
           [f FOR f IN field_list IF f.field_name = 'amount'][1] AS a
    FROM tagged_rows
    WHERE target_table = 'power_trades' AND (len(tag_list) > 0 OR len(field_list) > 0)
)
SELECT make_timestamp(coalesce(ts_nanos // 1000 - (ts_nanos % 1000 < 0)::INT, epoch_us(arrival_ts)))
           AS ts,
       [t.tag_value FOR t IN tag_list IF t.tag_name = 'symbol'][1] AS symbol,
       [t.tag_value FOR t IN tag_list IF t.tag_name = 'side'][1] AS side,
       coalesce(p.double_value, p.long_value) AS price,
       coalesce(a.double_value, a.long_value) AS amount
FROM trades
WHERE (price IS NOT NULL OR p.bool_value IS NULL AND p.string_value IS NULL)
  AND (amount IS NOT NULL OR a.bool_value IS NULL AND a.string_value IS NULL)
