"""Queries on non-broker sources: register calls, tagged rows and text logs."""
