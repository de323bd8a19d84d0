"""Node lifecycle queries: sessions, uptime, outages and birth declarations."""
