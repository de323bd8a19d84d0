-- uses: periodic_checks
SELECT tick, registered_nodes, stale_nodes FROM periodic_checks
