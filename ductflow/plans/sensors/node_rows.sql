-- Node readings timed in UTC without a zone.
SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts) FROM node_data
