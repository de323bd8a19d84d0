-- uses: filter_matches
SELECT subscriber, ingest_id, count(*) AS matching_filters
FROM messages JOIN filter_matches USING (topic)
GROUP BY ALL
