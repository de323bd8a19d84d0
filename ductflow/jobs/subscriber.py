"""Subscriber job that runs monitoring and ingestion on one subscriber's messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    element_at,
    isnotnull,
    lit,
    when,
)

from ductflow.functions.clock import utc_day
from ductflow.jobs.ingest import store_entries
from ductflow.jobs.parallel import run_concurrently
from ductflow.operators.audit import FleetMonitor, build_message_events
from ductflow.operators.ingest import READINGS_SCHEMA, build_ingest_entries
from ductflow.operators.payloads import (
    INGESTED_ROUTES,
    parse_messages,
    with_validation_results,
)
from ductflow.operators.rules import EVENT_COLUMNS, ORIGIN_COLUMNS
from ductflow.operators.skew import with_shuffle_hint
from ductflow.operators.topics import ROUTES, decode_topics, is_on_route
from ductflow.session import overridden, get_small_split_settings
from ductflow.settings import DEFAULTS, MonitorSettings
from ductflow.sources.scratch import materialize_to_parquet
from ductflow.sources.store import Store
from ductflow.sources.table import Batch


def stage_messages(messages: DataFrame) -> DataFrame:
    """Parse once for monitoring and ingestion, keeping payloads only for messages to quarantine."""
    is_rejected = is_on_route(*INGESTED_ROUTES) & isnotnull("reason")
    validated = with_validation_results(parse_messages(messages))
    return materialize_to_parquet(
        validated.withColumn("payload", when(is_rejected, col("payload")))
    )


def store_events(events: DataFrame, store: Store, batch: Batch) -> None:
    """Append events marked ``is_final`` and overwrite all stored non-final events with the rest."""
    store.events.append(
        events.withColumn("day", utc_day("ts")), batch, ["is_final=false"]
    )


def monitor_messages(
    parsed: DataFrame,
    history: DataFrame,
    store: Store,
    batch: Batch,
    settings: MonitorSettings = DEFAULTS,
) -> None:
    """Store monitoring events for the ``parsed`` batch, which must be included in ``history``.

    A batch may contain arbitrarily late messages, so events that depend on other messages are
    recomputed from the topics and timestamps of the full history.
    """
    if not store.events.holds(batch):
        message_events = build_message_events(parsed, settings).withColumn(
            "is_final", lit(True)
        )
        fleet_events = FleetMonitor(decode_topics(history), settings).events()
        store_events(
            message_events.unionByName(fleet_events.withColumn("is_final", lit(False))),
            store,
            batch,
        )


def process_messages(
    messages: DataFrame,
    history: DataFrame,
    store: Store,
    batch: Batch,
    known_tables: DataFrame | None = None,
    settings: MonitorSettings = DEFAULTS,
) -> None:
    """Monitor and ingest a batch concurrently. A rerun completes any interrupted writes."""
    spark = messages.sparkSession
    with overridden(spark, get_small_split_settings(spark)):
        staged = stage_messages(messages)
        run_concurrently(
            spark,
            lambda: monitor_messages(staged, history, store, batch, settings),
            lambda: store_entries(
                build_ingest_entries(staged), store, batch, known_tables
            ),
        )


def get_enriched_events(store: Store) -> DataFrame:
    """Return stored events joined with their source message's reading count and receipt."""
    column_types = EVENT_COLUMNS | ORIGIN_COLUMNS
    events = store.events.read(", ".join(map(" ".join, column_types.items()))).select(
        *column_types
    )
    reading_counts = store.readings.read(READINGS_SCHEMA).groupBy("ingest_id").count()
    receipts = store.receipts.read(
        "ingest_id bigint, status string, tables_created bigint"
    )
    receipts = receipts.selectExpr(
        "ingest_id", "status AS receipt_status", "tables_created"
    )
    return (
        events.filter("ingest_id IS NOT NULL")
        .join(with_shuffle_hint(reading_counts), "ingest_id", "left")
        .join(with_shuffle_hint(receipts), "ingest_id", "left")
        .selectExpr(
            *column_types, "coalesce(count, 0) AS readings", *receipts.columns[1:]
        )
        .unionByName(events.filter("ingest_id IS NULL"), allowMissingColumns=True)
    )


def reconcile_messages(messages: DataFrame, store: Store) -> DataFrame:
    """Return each message's stored ``events`` and ``readings`` counts and any rejection reason."""
    # Encode routes as integers, because aggregating strings forces a sort-based aggregation.
    routes = lit(sorted([*ROUTES, "UNKNOWN"]))
    route_index = array_position(routes, col("route")).cast("int").alias("route")
    outputs = (
        store.events.read().selectExpr("ingest_id", "true AS is_event"),
        store.readings.read().selectExpr("ingest_id", "true AS is_reading"),
    )
    combined = decode_topics(messages).select("ingest_id", route_index)
    for output in outputs:
        combined = combined.unionByName(
            output.filter("ingest_id IS NOT NULL"), allowMissingColumns=True
        )
    rejected = store.quarantine.read().filter("pos IS NULL")
    reasons = rejected.groupBy("ingest_id").agg(F.max("reason").alias("reason"))
    return (
        combined.groupBy("ingest_id")
        .agg(
            element_at(routes, F.max("route")).alias("route"),
            count("is_event").alias("events"),
            count("is_reading").alias("readings"),
        )
        .filter("route IS NOT NULL")
        .join(with_shuffle_hint(reasons), "ingest_id", "left")
    )
