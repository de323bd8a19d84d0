"""Ingest, monitor and analyse the telemetry of ventilation equipment on Apache Spark."""

__version__ = "0.1.0"
