-- uses: ingest_device_data
SELECT (row_number() OVER (ORDER BY ts DESC, ingest_id DESC, pos DESC))::INT AS rank,
       ts, node_id AS node_name, device_id AS device_name, value_double AS value
FROM ingest_device_data
WHERE table_name = 'room_temp' AND ts >= TIMESTAMP '2025-03-09'
QUALIFY rank <= 100
