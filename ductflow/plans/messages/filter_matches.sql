-- Each topic with each subscription that it matches, compared level by level.
WITH filters AS (
    SELECT *, string_split(topic_filter, '/') AS levels,
           levels[-1] = '#' AS open_ended,
           if(open_ended, levels[1:len(levels) - 1], levels) AS fixed
    FROM subscriptions
)
SELECT subscriber, topic_filter, topic
FROM (SELECT DISTINCT topic, string_split(topic, '/') AS sent FROM messages)
JOIN filters ON if(open_ended, len(sent) >= len(fixed), len(sent) = len(fixed))
WHERE len(list_filter(fixed, lambda level, i:
          level != '+' AND (level != sent[i] OR regexp_matches(level, '[+#]')))) = 0
  AND NOT (starts_with(topic, '$') AND levels[1] IN ('+', '#'))
