"""Queries that ingest messages or report on ingestion results."""
