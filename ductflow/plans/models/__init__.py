"""Queries that fit and apply room and node models."""
