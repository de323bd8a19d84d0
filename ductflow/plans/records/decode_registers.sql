-- uses: register_calls
SELECT ts, unit_id, op, address, quantity, mode_text,
       if(quantity = 'room_temperature', value / 10, NULL) AS temperature_c,
       if(result_code != 0, printf('0x%X', result_code), NULL) AS error_code, duration_ms
FROM register_calls
