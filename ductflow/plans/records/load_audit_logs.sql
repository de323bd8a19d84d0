WITH lines AS (
    SELECT *, regexp_extract(line_text,
                  '(?s)^\[(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3})\] \[([a-z]+)\] \[([a-z]+)\] (.*)',
                  ['stamp', 'channel', 'level', 'message']) AS head,
           try_strptime(head['stamp'], '%Y-%m-%d %H:%M:%S.%g') AS ts
    FROM audit_lines WHERE line_text != ''
), owned AS (
    SELECT *, max(if(ts IS NULL, NULL, line_no)) OVER (PARTITION BY file_name ORDER BY line_no)
              AS entry_line
    FROM lines WHERE ts IS NOT NULL OR NOT starts_with(line_text, '[')
), texts AS (
    SELECT file_name, entry_line AS line_no,
           string_agg(if(ts IS NULL, line_text, head.message), chr(10) ORDER BY owned.line_no)
               AS message
    FROM owned GROUP BY file_name, entry_line
)
SELECT file_name, line_no, ts, head.channel AS channel, head.level AS level,
       split_part(head.message, ' - ', 1) AS event,
       regexp_extract_all(head.message, 'Node: ([^,]*)', 1)[1] AS node_id, message
FROM lines JOIN texts USING (file_name, line_no)
