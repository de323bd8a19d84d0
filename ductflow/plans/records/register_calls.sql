-- Register calls timed in UTC without a zone, with their meaning. The two lists are the names of
-- the run modes and control modes, in the order of their codes from 0.
SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts),
       CASE WHEN op = 'read_input' AND address = 2 THEN 'run_mode'
            WHEN op = 'read_input' AND address = 19 THEN 'room_temperature'
            WHEN op IN ('read_holding', 'write') AND address = 367 THEN 'control_mode'
       END AS quantity,
       if(result_code = 0, raw_value, NULL) AS value,
       CASE WHEN value IS NULL THEN NULL
            WHEN quantity = 'run_mode' THEN coalesce([
                'Stopped', 'Starting up', 'Starting reduced speed', 'Starting full speed',
                'Starting normal run', 'Normal run', 'Support control heating',
                'Support control cooling', 'CO2 run', 'Night cooling', 'Full speed stop',
                'Stopping fan'][value + 1], 'Unknown')
            WHEN quantity = 'control_mode' THEN coalesce([
                'Manual OFF', 'Manual reduced speed', 'Manual normal speed',
                'Auto'][value + 1], 'Unknown')
       END AS mode_text
FROM register_reads
