-- uses: decoded_messages
SELECT ingest_id, group_id, msg_type, node_id, device_id, route FROM decoded_messages
