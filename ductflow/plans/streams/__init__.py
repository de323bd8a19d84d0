"""Queries that replay historical input through the streaming jobs."""
