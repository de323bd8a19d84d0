-- uses: filter_subscriptions
WITH delivered AS (
    FROM messages
    JOIN filter_matches USING (topic)
    JOIN filter_subscriptions USING (subscriber, ingest_id)
)
SELECT subscriber, topic_filter, count(DISTINCT topic) AS topics, count(ingest_id) AS messages,
       count(*) FILTER (matching_filters = 1) AS own_messages,
       CASE WHEN regexp_matches(topic_filter, '(?s)[^/][+#]|\+[^/]|#.') THEN 'malformed'
            WHEN topics = 0 THEN 'unused'
            WHEN own_messages = 0 THEN 'covered'
            ELSE 'needed' END AS status
FROM subscriptions LEFT JOIN delivered USING (subscriber, topic_filter)
GROUP BY subscriber, topic_filter
