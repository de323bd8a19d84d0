"""Shared input readers and defaults for the predefined queries."""

from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from ductflow.jobs.ingest import ingest_messages
from ductflow.operators.catalog import DECLARING_ROUTES
from ductflow.operators.ingest import build_ingest_entries
from ductflow.operators.payloads import INGESTED_ROUTES, parse_messages
from ductflow.operators.topics import decode_topics
from ductflow.sources.inputs import read_input
from ductflow.sources.intake import InputFileTracker
from ductflow.sources.scratch import resolve_output_folder
from ductflow.sources.store import Store

# Default as-of time for queries, and the last complete day before it.
# Fixed defaults keep query results deterministic across runs.
REPORT_TIME = datetime(2025, 3, 10, tzinfo=timezone.utc)
REPORT_DAY = date(2025, 3, 9)


def read_decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read messages from ``data_dir`` and decode their topics."""
    return decode_topics(read_input(spark, data_dir, "messages"))


def read_parsed_messages(spark: SparkSession, data_dir: str, *routes: str) -> DataFrame:
    """Read messages on ``routes`` from ``data_dir`` and parse their payloads."""
    return parse_messages(read_input(spark, data_dir, "messages"), *routes)


def read_message_entries(spark: SparkSession, data_dir: str, *routes: str) -> DataFrame:
    """Read messages on ``routes``, validate them and split them into ingest entries."""
    return build_ingest_entries(read_parsed_messages(spark, data_dir, *routes))


def ensure_ingested(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    routes: Sequence[str] = INGESTED_ROUTES,
) -> Store:
    """Ingest pending messages on ``routes`` into the store at ``output`` and return the store."""
    output = resolve_output_folder(spark, output)
    store = Store(spark, output)
    needs_known_tables = not set(routes).isdisjoint(DECLARING_ROUTES)
    file_tracker = InputFileTracker(spark, data_dir, "messages", output)
    for messages, batch in file_tracker.pending("-".join(["ingest", *routes])):
        known_tables = (
            read_input(spark, data_dir, "known_tables") if needs_known_tables else None
        )
        ingest_messages(messages, store, batch, known_tables, routes)
    return store
