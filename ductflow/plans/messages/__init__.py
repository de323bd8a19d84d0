"""Queries on raw messages: routing, decoding, validation and delivery quality."""
